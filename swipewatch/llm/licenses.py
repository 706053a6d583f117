"""Detect file licenses using TF-IDF cosine similarity to templates and directory inheritance.

A single scan of the full texts extracts candidate license passages. Each distinct passage becomes a sparse vector of
unigrams and bigrams and is scored against the templates by joining on terms. A file without its own license inherits
from the nearest ancestor directory that contains a license file. All steps use built-in Spark functions.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch.llm.documents import to_valid_utf8
from swipewatch.llm.license_templates import ALL_RIGHTS_RESERVED, builtin_templates
from swipewatch.llm.skew import MAX_BROADCAST_ROWS, salted_join
from swipewatch.llm.staging import materialize

UNKNOWN = "NOASSERTION"
# Maximum number of (template, term) pairs, which bounds the size of the broadcast index.
MAX_TEMPLATE_TERMS = 4 * MAX_BROADCAST_ROWS

_RESULT_COLUMNS = ["license", "license_score", "license_origin", "license_path"]
# Patterns for license file names and for keywords that identify a line as legal text.
_LICENSE_FILE_PATTERN = r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_LEGAL_KEYWORDS_PATTERN = "(?i)licen[cs]|rights reserved|permission|permitted|redistribut|warrant|public domain|cc[ -]by"
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_TOKEN_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)?"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6
) -> DataFrame:
    """Detect the ``license`` of each (``repo``, ``path``, ``text``) row and drop the ``text`` column.

    ``templates`` has the columns ``license`` and ``text``, allows multiple texts per license, and defaults to the
    built-in templates. ``license_origin`` is "own" or "inherited", ``license_path`` is the file the license was detected
    in, and ``license_score`` is the cosine similarity; all four columns are null if no license applies. A license file
    that matches no template is labeled ``UNKNOWN``. That label is inherited too, so a license higher in the tree never
    overrides it.

    Within a file, the longest and closest template match wins, and a bare "all rights reserved" notice is used only if
    nothing else matches. Within a directory, the license file with the highest score wins. Remaining ties are broken by
    license and path in code point order. Rows with a null ``repo`` form a separate tree, rows with a null ``path``
    inherit nothing, and null or empty texts can only inherit. Duplicate rows get identical results. See
    ``swipewatch.llm`` for column name collisions and empty inputs.
    """
    if templates is None:
        templates = files.sparkSession.createDataFrame(
            pa.table(list(zip(*builtin_templates())), ["license", "text"])
        )
    scanned_files = materialize(
        _with_passages(files.drop(*_RESULT_COLUMNS)), "license-passages"
    )
    own_license = _detect_file_licenses(scanned_files, templates, min_cosine)
    detected_license = F.coalesce("license", F.when(F.col("is_license_file"), UNKNOWN))
    labeled_files = materialize(
        scanned_files.drop("passages")
        .join(own_license, "file", "left")
        .withColumn("license", detected_license),
        "own-licenses",
    )

    join_keys = ["tree", "directory"]
    directories = materialize(labeled_files.groupBy(*join_keys).count(), "directories")
    joined = salted_join(
        labeled_files,
        _resolve_inherited_licenses(directories, labeled_files),
        join_keys,
        ["file"],
        "left",
        directories,
    )
    own_license = F.struct("license", "score", F.lit("own").alias("origin"), "path")
    inherited_license = F.when(F.col("path").isNotNull(), F.col("inherited"))
    resolved_license = F.when(F.col("license").isNotNull(), own_license).otherwise(
        inherited_license
    )
    fields = ("license", "score", "origin", "path")
    return joined.select(
        "row.*",
        *(
            resolved_license[field].alias(name)
            for field, name in zip(fields, _RESULT_COLUMNS)
        ),
    )


def _with_passages(files: DataFrame) -> DataFrame:
    """Extract candidate ``passages``: each line and paragraph with a legal keyword, those paragraphs concatenated, and
    the full text of license files. The ``file`` IDs are only stable once the result is materialized.
    """
    text = to_valid_utf8()
    path = F.col("path").cast("string")
    segments = F.filter(F.split(path, r"[/\\]"), lambda segment: ~segment.isin("", "."))
    is_license_file = F.coalesce(
        F.array_join(segments, "/").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )

    def filter_legal_text(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.rlike(_LEGAL_KEYWORDS_PATTERN))

    parsed_files = files.select(
        F.struct("*").dropFields("text").alias("row"),
        F.monotonically_increasing_id().alias("file"),
        F.coalesce(F.concat(F.lit("/"), F.col("repo").cast("string")), F.lit("")).alias(
            "tree"
        ),
        path.alias("path"),
        F.concat_ws(
            "/", F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
        ).alias("directory"),
        is_license_file.alias("is_license_file"),
        filter_legal_text(F.split(text, _PARAGRAPH_BREAK_PATTERN)).alias("paragraphs"),
        F.when(is_license_file, text).otherwise("").alias("whole"),
    )
    legal_text = F.array_join("paragraphs", "\n")
    passages = F.concat(
        F.array("whole", legal_text),
        "paragraphs",
        filter_legal_text(F.split(legal_text, "\n")),
    )
    return parsed_files.withColumn(
        "passages", F.array_remove(F.array_distinct(passages), "")
    ).drop("paragraphs", "whole")


def _detect_file_licenses(
    scanned_files: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and its ``score`` for each ``file`` that matches a template."""
    passages = scanned_files.select(
        "file", F.explode("passages").alias("text")
    ).withColumn("passage", F.sha2("text", 256))
    distinct_passages = materialize(
        passages.groupBy("passage", "text").count(), "distinct-passages"
    )
    passage_matches = _match_best_templates(distinct_passages, templates).filter(
        F.col("score") >= min_cosine
    )
    file_matches = salted_join(
        passages.drop("text"),
        passage_matches,
        ["passage"],
        ["file"],
        counts=distinct_passages,
    )
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED, -F.col("evidence"), "license", "score"
    )
    return (
        file_matches.groupBy("file")
        .agg(F.min(sort_key).alias("best"))
        .select("file", "best.license", "best.score")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, labeled_files: DataFrame
) -> DataFrame:
    """Return each directory's ``inherited`` license, taken from its nearest licensed ancestor (including itself)."""
    license_info = F.struct(
        "license", "score", F.lit("inherited").alias("origin"), "path"
    ).alias("inherited")
    sort_key = F.struct(-F.coalesce("score", F.lit(0.0)), license_info)
    by_directory = labeled_files.filter("is_license_file").groupBy(
        "tree", F.col("directory").alias("ancestor")
    )
    directory_licenses = by_directory.agg(
        F.min(sort_key)["inherited"].alias("inherited")
    )
    levels = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestor_paths = F.transform(
        levels,
        lambda level: F.call_function(
            "substring_index", F.col("directory"), F.lit("/"), level
        ),
    )
    ancestors = directories.select(
        "tree", "directory", F.posexplode(ancestor_paths).alias("level", "ancestor")
    )
    ancestor_licenses = salted_join(
        ancestors, directory_licenses, ["tree", "ancestor"], ["directory"]
    )
    return ancestor_licenses.groupBy("tree", "directory").agg(
        F.max_by("inherited", "level").alias("inherited")
    )


def _match_best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the ``license`` and cosine ``score`` of the most similar template for each ``passage``, along with
    ``evidence``: the score times the dot product, which favors long matches over short ones.
    """
    term_index = materialize(_build_term_index(templates), "license-terms")
    if term_index.count() > MAX_TEMPLATE_TERMS:
        raise ValueError(f"The templates may have {MAX_TEMPLATE_TERMS} terms together")
    idfs = term_index.select("term", "idf").distinct()
    terms = _compute_term_frequencies(passages, "passage").join(
        F.broadcast(idfs), "term", "left"
    )
    # Out-of-vocabulary terms, such as a copyright holder's name, get the minimum IDF.
    weighted_terms = terms.withColumn(
        "weight", F.col("tf") * F.coalesce("idf", F.lit(1.0))
    )
    terms_with_norm = weighted_terms.withColumn(
        "norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("passage")))
    )
    matched_terms = terms_with_norm.join(F.broadcast(term_index.drop("idf")), "term")
    dot_products = matched_terms.groupBy("passage", "license", "template").agg(
        F.sum(F.col("weight") * F.col("unit_weight")).alias("dot"),
        F.max("norm").alias("norm"),
    )
    score = F.round(F.col("dot") / F.col("norm"), 9)
    evidence = F.round(F.col("dot") ** 2 / F.col("norm"), 9)
    sort_key = F.struct(
        -score, "license", score.alias("score"), evidence.alias("evidence")
    )
    best_matches = dot_products.groupBy("passage").agg(F.min(sort_key).alias("best"))
    return best_matches.select("passage", "best.license", "best.score", "best.evidence")


def _build_term_index(templates: DataFrame) -> DataFrame:
    """Return the ``idf`` across licenses and the L2-normalized TF-IDF weight for each template and ``term``."""
    valid_templates = (
        templates.select("license", to_valid_utf8().alias("text")).dropna().distinct()
    )
    n_licenses = valid_templates.select("license").distinct().count()
    terms = _compute_term_frequencies(
        valid_templates.withColumn("template", F.xxhash64("license", "text")),
        "template",
        "license",
    )
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    terms_with_idf = terms.withColumn("idf", 1 + F.log(n_licenses / licenses_with_term))
    weight = F.col("tf") * F.col("idf")
    normalized_terms = terms_with_idf.withColumn(
        "unit_weight",
        weight / F.sqrt(F.sum(weight**2).over(Window.partitionBy("template"))),
    )
    return normalized_terms.select("term", "idf", "license", "template", "unit_weight")


def _compute_term_frequencies(
    texts: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Compute the sublinear ``tf`` of each unigram and bigram. Later aggregations reuse the single shuffle by ``key``."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0)
    tokenized = texts.repartition(key).select(key, *extra_cols, tokens.alias("words"))
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    terms = tokenized.select(
        key,
        *extra_cols,
        F.explode(F.concat("words", F.array_compact(bigrams))).alias("term"),
    )
    return terms.groupBy(key, *extra_cols, "term").agg(
        (1 + F.log(F.count("*"))).alias("tf")
    )
