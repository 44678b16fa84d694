"""Weekly retail markdown planning on Apache Spark."""
