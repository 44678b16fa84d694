"""Entry point for ``python -m redtag`` and ``spark-submit redtag/__main__.py``."""

import sys

from redtag.cli import main

if __name__ == "__main__":
    sys.exit(main())
