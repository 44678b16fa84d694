"""Extract article text from web pages by inferring each host's template from its own pages."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.llm.columns import null_to_empty
from redtag.llm.dom import parse_page
from redtag.llm.repeats import apply_to_distinct_rows
from redtag.llm.tasks import limit_arrow_batch_size, apply_scalar_udf
from redtag.llm.tree_matching import MIN_SIMILARITY, Layouts, choose_models, generalise
from redtag.llm.wrapper import (
    DOMINANT_FRACTION,
    MIN_CONFIDENT_PAGES,
    ContentSelection,
    WeightedPage,
    outline,
    get_text_at,
)
from redtag.operators.joins import broadcast_if_small, lookup
from redtag.session import configure_session
from redtag.sources.scratch import materialize

_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

_OUTLINE_SCHEMA = (
    "shape string, places array<int>, texts array<long>, chars array<int>, unlinked array<int>, "
    "article long, version long"
)
_SELECTION_SCHEMA = "candidates array<int>, content array<int>, lead long"

# Initial and maximum number of shapes per host that one task evaluates as layout models in a pass.
_FIRST_TRIAL, _LARGEST_TRIAL = 64, 1000


def extract_main_text(
    pages: DataFrame, pages_per_lot: int = 64, bytes_per_lot: int = 8 << 20
) -> DataFrame:
    """Extract each page's article, removing the host's template, boilerplate and user comments.

    All pages of a host are aligned with its layout models, and text frequencies are counted across
    the host. Constant nodes are treated as template, and the slot with varying text as content.
    Within that slot, only boilerplate flagged by `furniture` and template-like repeated text are
    removed. A page with no similar pages is extracted from its markup alone. Ties between models go
    to the one whose shape sorts last, and containers that tie as article candidates are all kept.

    Each distinct DOM shape is aligned once. A host's shapes are hashed into buckets of about
    ``pages_per_lot`` shapes or ``bytes_per_lot`` bytes to distribute that work across the cluster.
    Bucket size does not affect the result.

    Returns one row per input row: ``page_id``, ``url`` and ``text``, one block per line, with
    character references decoded and whitespace collapsed. Other input columns are ignored.

    Null or empty html produces empty text, and long pages are never truncated. Pages without a url
    are grouped as one host. Duplicate pages count once for template detection; ids may be null or
    duplicated. Empty input produces empty output.
    """
    limit_arrow_batch_size(configure_session(pages.sparkSession))
    with_host = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.make_valid_utf8(null_to_empty("html")).alias("html"),
        F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1).alias("host"),
    )
    return apply_to_distinct_rows(
        with_host, "page_id", partial(_extract, pages_per_lot, bytes_per_lot)
    )


def _extract(pages_per_lot: int, bytes_per_lot: int, hosted: DataFrame) -> DataFrame:
    """Select each page's article text runs from the outlines, then reparse it to extract them."""
    page_key = F.struct(
        "page_id", F.md5("url").alias("url"), F.md5("html").alias("html")
    )
    hosted = hosted.withColumn("page", _digest(F.to_json(page_key)))
    outline_col = apply_scalar_udf(
        lambda html: outline(parse_page(html)), _OUTLINE_SCHEMA, F.col("html")
    )
    outlines = hosted.withColumn("outline", outline_col).select(
        "page", "host", "outline.*"
    )
    outlines = materialize(outlines, "outlines").withColumn(
        "shape_id", _digest(F.col("shape"))
    )

    aligned_shapes = _materialize_and_broadcast_if_small(
        _align_shapes(_normalise_shapes(outlines), pages_per_lot, bytes_per_lot),
        "aligned-shapes",
    )
    aligned_pages = outlines.join(aligned_shapes, ["host", "shape_id"]).withColumns(
        {
            "layout": F.expr("shape_slots[0]"),
            "slots": F.expr("transform(places, place -> shape_slots[place])"),
        }
    )
    aligned_pages = aligned_pages.join(
        _materialize_and_broadcast_if_small(
            _find_template_runs(aligned_pages), "templates"
        ),
        "page",
        "left",
    )
    article_runs = _materialize_and_broadcast_if_small(
        _find_article_runs(_select_content(aligned_pages, aligned_shapes)), "kept-runs"
    )
    text = apply_scalar_udf(_extract_page_text, "string", F.col("html"), F.col("kept"))
    return hosted.join(article_runs, "page", "left").select(
        "page_id", "url", "copies", text.alias("text")
    )


def _normalise_shapes(outlines: DataFrame) -> DataFrame:
    """Return the normalised ``shape`` and its ``paths`` for each host and shape_id.

    Only class and id names that recur within the host are kept. A name containing one page's title
    or number would prevent that page from matching any other.
    """
    shapes = outlines.groupBy("host", "shape_id", "shape").agg(
        F.expr("count(DISTINCT article) AS articles")
    )
    shapes = materialize(shapes, "named-shapes")
    nodes = F.from_json("shape", "array<array<string>>")
    node_names = F.flatten(
        F.transform(nodes, lambda node: F.from_json(node[2], "array<string>"))
    )
    occurrences = shapes.withColumn("name", F.explode(F.array_distinct(node_names)))
    name_counts = occurrences.groupBy("host", "name").agg(
        F.sum("articles").alias("users")
    )
    frequent_names = (
        lookup(
            occurrences,
            name_counts.filter(F.col("users") >= MIN_CONFIDENT_PAGES),
            ["host", "name"],
            "left_semi",
        )
        .groupBy("host", "shape_id")
        .agg(F.collect_list("name").alias("names"))
    )
    names = F.coalesce("names", F.array().cast("array<string>"))
    normalised = apply_scalar_udf(
        generalise, "shape string, paths array<long>", F.col("shape"), names
    )
    shapes = shapes.join(frequent_names, ["host", "shape_id"], "left").withColumn(
        "general", normalised
    )
    return materialize(shapes.select("host", "shape_id", "general.*"), "shapes")


def _align_shapes(
    shapes: DataFrame, shapes_per_bucket: int, bytes_per_lot: int
) -> DataFrame:
    """Return ``shape_slots``, the layout slot of every node, for each host and shape_id.

    Each pass selects layout models from a host's largest shapes in one task, then aligns all
    similar shapes with them across the cluster. Passes repeat until every shape is aligned.
    """
    shapes = shapes.withColumn("form", _digest(F.col("shape")))
    unaligned = shapes.drop("shape_id").dropDuplicates(["host", "form"])
    passes = []
    while not passes or not unaligned.isEmpty():
        models = _select_layout_models(
            unaligned, min(_FIRST_TRIAL << len(passes), _LARGEST_TRIAL)
        )
        result = _align_by_bucket(
            _assign_buckets(unaligned, shapes_per_bucket, bytes_per_lot), models
        )
        passes.append(materialize(result, "tried-shapes"))
        unaligned = passes[-1].filter("shape_slots IS NULL").drop("shape_slots")
    aligned = reduce(DataFrame.union, passes).filter("shape_slots IS NOT NULL")
    return shapes.join(aligned, ["host", "form"]).select(
        "host", "shape_id", "shape_slots"
    )


def _select_layout_models(shapes: DataFrame, max_candidates: int) -> DataFrame:
    """Select models from each host's largest shapes, returning one row per model with ``paths``."""
    largest_first = Window.partitionBy("host").orderBy(F.size("paths").desc(), "shape")
    models = (
        shapes.withColumn("rank", F.row_number().over(largest_first))
        .filter(F.col("rank") <= max_candidates)
        .groupBy("host")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("shape", "paths"))).alias(
                "tried"
            )
        )
        .withColumn(
            "models",
            apply_scalar_udf(choose_models, "array<string>", F.map_keys("tried")),
        )
        .withColumn("model", F.explode_outer("models"))
        .selectExpr("host", "model", "tried[model] AS paths")
    )
    return materialize(models.withColumn("model_id", _digest(F.col("model"))), "models")


def _assign_buckets(
    shapes: DataFrame, shapes_per_bucket: int, bytes_per_lot: int
) -> DataFrame:
    num_buckets = F.greatest(
        F.count("*") / shapes_per_bucket, F.sum(F.length("shape")) / bytes_per_lot
    )
    with_counts = lookup(
        shapes, shapes.groupBy("host").agg(F.ceil(num_buckets).alias("lots")), ["host"]
    )
    return with_counts.withColumn("lot", F.expr("pmod(xxhash64(form), lots)")).drop(
        "lots"
    )


def _align_by_bucket(shapes: DataFrame, models: DataFrame) -> DataFrame:
    """Return each shape with its ``shape_slots``, which is null if no model is similar."""
    num_partitions = int(shapes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = apply_scalar_udf(
        _assign_slots, "array<array<long>>", F.col("models"), F.col("own.shape")
    )
    return (
        shapes.repartition(num_partitions, "host", "lot")
        .groupBy("host", "lot")
        .agg(F.collect_list(F.struct("form", "shape", "paths")).alias("own"))
        .join(_find_candidate_models(shapes, models), ["host", "lot"], "left")
        .withColumn("shape_slots", slots)
        .select("host", F.inline(F.arrays_zip("own", "shape_slots")))
        .select("host", "own.*", "shape_slots")
    )


def _find_candidate_models(shapes: DataFrame, models: DataFrame) -> DataFrame:
    """Return, for each bucket, the ``models`` that may be similar to one of its shapes.

    Uses prefix filtering: a similar model contains most of a shape's paths, so it must contain at
    least one of the paths that are rarest among the models.
    """
    model_paths = models.selectExpr(
        "host", "model_id", "explode(array_distinct(paths)) AS path"
    )
    rarest_first = Window.partitionBy("host", "form").orderBy("count", "path")
    return (
        shapes.selectExpr(
            "host", "lot", "form", "size(paths) AS size", "explode(paths) AS path"
        )
        .transform(
            lookup, model_paths.groupBy("host", "path").count(), ["host", "path"]
        )
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= (1 - MIN_SIMILARITY) * F.col("size") + 1)
        .select("host", "lot", "path")
        .distinct()
        .join(model_paths, ["host", "path"])
        .select("host", "lot", "model_id")
        .distinct()
        .join(models, ["host", "model_id"])
        .groupBy("host", "lot")
        .agg(F.collect_list("model").alias("models"))
    )


def _find_template_runs(aligned_pages: DataFrame) -> DataFrame:
    """Return a ``template`` map per page, from text run position to page frequency statistics.

    Only constant runs that aren't already marked as boilerplate are included.
    """
    entry = F.struct("position", F.struct("pages", "everywhere"))
    runs = aligned_pages.select(
        "page", "host", F.posexplode(_nodes("unlinked")).alias("position", "run")
    )
    return (
        runs.select("page", "host", "position", "run.*")
        .filter("unlinked IS NOT NULL")
        .join(
            _materialize_and_broadcast_if_small(
                _find_template_texts(aligned_pages), "constants"
            ),
            ["host", "slot", "text", "chars"],
        )
        .groupBy("page")
        .agg(F.map_from_entries(F.collect_list(entry)).alias("template"))
    )


def _find_template_texts(aligned_pages: DataFrame) -> DataFrame:
    """Return template texts by host and slot, with the number of ``pages`` containing each.

    A text is template if it repeats in a common slot that holds mostly repeated text (such as
    rotating ads), or if nearly all pages of a layout have it in the same slot. ``everywhere`` is
    true if the text appears in its slot on nearly all pages that have that slot.
    """
    distinct_runs = F.array_distinct(
        F.filter(_nodes(), lambda node: node["text"].isNotNull())
    )
    unique_pages = materialize(
        _select_representative_pages(
            aligned_pages.withColumn("runs", distinct_runs), "runs"
        ),
        "witnesses",
    )
    runs = unique_pages.select("host", F.inline("runs"))
    text_counts = runs.groupBy("host", "slot", "text", "chars").agg(
        F.count("*").alias("pages")
    )
    repeated = materialize(text_counts.filter("pages > 1"), "repeated-texts")

    slot_keys = ["host", "slot"]
    layout_counts = unique_pages.groupBy("host", "layout").agg(
        F.count("*").alias("peers")
    )
    slot_stats = (
        unique_pages.select(
            "host", "layout", F.explode(F.array_distinct("runs.slot")).alias("slot")
        )
        .groupBy("host", "layout", "slot")
        .agg(F.count("*").alias("slot_pages"))
        .join(layout_counts, ["host", "layout"])
        .join(
            runs.groupBy(slot_keys).agg(F.sum("chars").alias("slot_chars")), slot_keys
        )
        .join(
            repeated.groupBy(slot_keys).agg(
                F.expr("sum(pages * chars) AS repeated_chars")
            ),
            slot_keys,
        )
    )
    is_common = 4 * F.col("slot_pages") >= F.col("peers")
    is_template_slot = is_common & (
        F.col("repeated_chars") >= DOMINANT_FRACTION * F.col("slot_chars")
    )
    min_pages = F.when(is_template_slot, 2).otherwise(
        F.greatest(F.lit(MIN_CONFIDENT_PAGES), DOMINANT_FRACTION * F.col("peers"))
    )
    is_dominant = (F.col("pages") >= DOMINANT_FRACTION * F.col("slot_pages")).alias(
        "everywhere"
    )
    template_texts = repeated.join(slot_stats, slot_keys).filter(
        F.col("pages") >= min_pages
    )
    return template_texts.select(*repeated.columns, is_dominant)


def _select_content(aligned_pages: DataFrame, aligned_shapes: DataFrame) -> DataFrame:
    """Compute each page's `ContentSelection` using the mean slot weights across its host."""
    page_cols = [F.col(name) for name in ("shape", "places", "unlinked", "template")]
    weights = apply_scalar_udf(
        lambda *fields: WeightedPage(*fields).weights(), "array<long>", *page_cols
    )
    slot_weights = (
        aligned_pages.withColumn("weights", weights)
        .select("host", F.inline(F.arrays_zip("slots", "weights")))
        .groupBy("host", F.col("slots").alias("slot"))
        .agg((F.sum("weights") / F.count("*")).alias("weight"))
    )
    shape_weights = (
        aligned_shapes.select(
            "host", "shape_id", F.posexplode("shape_slots").alias("place", "slot")
        )
        .join(slot_weights, ["host", "slot"])
        .groupBy("host", "shape_id")
        .agg(F.expr("sort_array(collect_list(struct(place, weight))).weight AS usual"))
    )
    selection = apply_scalar_udf(
        _select_page_content,
        _SELECTION_SCHEMA,
        F.col("usual"),
        F.col("chars"),
        *page_cols,
    )
    weighted_pages = aligned_pages.join(
        _materialize_and_broadcast_if_small(shape_weights, "usual-weights"),
        ["host", "shape_id"],
    )
    keys = ["page", "host", "layout", "article", "version"]
    return materialize(
        weighted_pages.withColumn("choice", selection).select(*keys, "choice.*"),
        "choices",
    )


def _find_article_runs(selections: DataFrame) -> DataFrame:
    """Return ``kept``, the positions of the article's text runs, for each page."""
    lead_totals = (
        _select_representative_pages(selections, "lead")
        .groupBy("host", "layout")
        .agg(F.sum("lead").alias("leads"))
    )
    return selections.join(
        _materialize_and_broadcast_if_small(lead_totals, "leads"), ["host", "layout"]
    ).selectExpr("page", "if(leads < 0, candidates, content) AS kept")


def _select_representative_pages(pages: DataFrame, column: str) -> DataFrame:
    """Deduplicate by host and article, keeping the layout and ``column`` of the highest version."""
    representative = F.max_by(F.struct("layout", column), "version").alias("witness")
    return (
        pages.groupBy("host", "article").agg(representative).select("host", "witness.*")
    )


def _nodes(*extra_cols: str) -> Column:
    return F.arrays_zip(
        F.col("slots").alias("slot"), F.col("texts").alias("text"), "chars", *extra_cols
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _materialize_and_broadcast_if_small(df: DataFrame, name: str) -> DataFrame:
    return broadcast_if_small(materialize(df, name))


def _assign_slots(
    models: list[str] | None, shapes: list[str]
) -> list[list[int] | None]:
    return list(map(Layouts(models or ()).slots, shapes))


def _select_page_content(
    usual: list[float], chars: list[int], shape: str, places: list[int], *runs
) -> ContentSelection:
    return WeightedPage(shape, places, *runs).choose(
        [usual[node_idx] for node_idx in places], chars
    )


def _extract_page_text(html: str, kept: list[int]) -> str:
    return get_text_at(parse_page(html), kept)
