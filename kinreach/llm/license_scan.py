"""License detection by TF-IDF cosine similarity, with inheritance from the nearest license file. Uses no UDFs.

A file's *header* spans from the first to the last line containing a legal keyword, anywhere in the text. For a license
file it is the entire text. The header, and its paragraphs and sentences that contain a legal keyword, are the
*passages* compared with templates. Vectors are stored as one row per term (unigram or bigram), so the join only
touches shared terms.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    log,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinreach.llm.frames import stored
from kinreach.llm.license_templates import ALL_RIGHTS_RESERVED, load_builtin_templates
from kinreach.operators.bounded import fits_broadcast
from kinreach.operators.joins import skew_join

UNRECOGNISED = "NOASSERTION"
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "creative commons",
    "cc by",
    "cc0",
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_COPYRIGHT_HOLDER_PATTERN = (
    r"(?m)(copyright +(\(c\)|©|\d{4})|©).{0,100}?(?=all rights reserved|\. |$)"
)
_PARAGRAPH_END_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_END_PATTERN = r"\n|\. (?!\d)"


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.6
) -> DataFrame:
    """Detect the license of each file.

    ``files`` has ``doc_id``, ``path`` and ``text`` columns. Paths are slash-separated and start with the repository.
    ``templates`` has ``license`` and ``text`` columns.

    Returns ``doc_id``, ``path``, ``license``, its ``cosine``, the ``origin`` (``header``, ``license_file`` or
    ``inherited``) and the ``license_path`` of the file that declares it. The last four are null if no license applies.

    A file's own license takes precedence, except that a recognised license file overrides a bare "all rights reserved".
    If several passages reach ``min_cosine``, the one with the most matching text is used, with ties going to the first
    license in sort order. An unmatched license file is ``NOASSERTION`` and shadows those in ancestor directories. A
    null text declares no license, and a null path inherits none.
    """
    templates = (
        load_builtin_templates(files.sparkSession) if templates is None else templates
    )
    files = stored(
        _with_passages(files).withColumn("file", monotonically_increasing_id())
    )
    passages_df = files.select("file", explode("passages").alias("text")).withColumn(
        "passage", sha2("text", 256)
    )
    matches_df = _match_templates(
        passages_df.select("passage", "text").distinct(), templates, min_cosine
    )
    declared_df = skew_join(
        passages_df.select("file", "passage"), matches_df, ["passage"]
    )
    declared_df = declared_df.groupBy("file").agg(F.min("match").alias("match"))
    fallback_match = when(
        col("is_license_file"),
        _build_match_struct(lit(0.0), lit(UNRECOGNISED), lit(None)),
    )
    files = (
        files.drop("passages")
        .join(declared_df, "file", "left")
        .withColumn("match", nvl("match", fallback_match))
    )
    files = stored(
        files.withColumn("directory", regexp_extract("path", "(?s)^(.*/)", 1))
    )

    own_match = col("match")
    ancestor_match = col("above.match")
    is_overridden = (own_match["license"] == ALL_RIGHTS_RESERVED) & (
        ancestor_match["license"] != UNRECOGNISED
    )
    is_inherited = ancestor_match.isNotNull() & (own_match.isNull() | is_overridden)
    origin = when(is_inherited, "inherited").when(
        col("is_license_file"), "license_file"
    )
    return skew_join(
        files, _find_nearest_license_files(files), ["directory"], "left"
    ).select(
        "doc_id",
        "path",
        *(
            when(is_inherited, ancestor_match).otherwise(own_match)[name].alias(name)
            for name in ("license", "cosine")
        ),
        origin.when(own_match.isNotNull(), "header").alias("origin"),
        when(is_inherited, col("above.path"))
        .when(own_match.isNotNull(), col("path"))
        .alias("license_path"),
    )


def _has_legal_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LEGAL_KEYWORDS))


def _with_passages(files: DataFrame) -> DataFrame:
    """Extract each file's distinct passages, lower-cased and with copyright holder names removed."""
    text = col("text")
    use_full_text = col("is_license_file")
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    files = files.select(
        "doc_id",
        "path",
        is_license_file.alias("is_license_file"),
        lower("text").alias("text"),
    )
    files = files.withColumn(
        "lines", when(~use_full_text & _has_legal_keyword(text), split(text, "\n"))
    )
    files = files.withColumn(
        "legal",
        transform(
            "lines", lambda line, index: when(_has_legal_keyword(line), index + 1)
        ),
    )
    first_line = array_min("legal")
    last_line = array_max("legal")
    header = when(use_full_text, text).otherwise(
        array_join(F.slice("lines", first_line, last_line - first_line + 1), "\n")
    )
    files = files.withColumn(
        "header", regexp_replace(header, _COPYRIGHT_HOLDER_PATTERN, "")
    )
    segments = F.filter(
        concat(
            split("header", _PARAGRAPH_END_PATTERN),
            split("header", _SENTENCE_END_PATTERN),
        ),
        _has_legal_keyword,
    )
    return files.select(
        "doc_id",
        "path",
        use_full_text,
        array_union(array("header"), segments).alias("passages"),
    )


def _term_frequencies(texts_df: DataFrame, *key_cols: str) -> DataFrame:
    """Compute sublinear ``tf`` per text and ``term``, normalizing "licence" spelling and ".0" version suffixes."""
    normalized = regexp_replace(
        replace(lower("text"), lit("licence"), lit("license")), r"(?<=\d)\.0\b", ""
    )
    tokenized_df = texts_df.select(
        *key_cols,
        regexp_extract_all(normalized, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias("words"),
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = array_compact(
        zip_with(
            "words",
            next_words,
            lambda word, next_word: concat(word, lit(" "), next_word),
        )
    )
    terms_df = tokenized_df.select(
        *key_cols, explode(concat("words", bigrams)).alias("term")
    )
    return terms_df.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _match_templates(
    passages_df: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best template ``match`` for each passage that reaches ``min_cosine``.

    IDF is based on the number of licenses that use a term. Out-of-vocabulary terms get an IDF of 1, the same as terms
    that every license uses.
    """
    templates = templates.select("license", "text").dropna().distinct()
    terms_df = _term_frequencies(
        templates.withColumn("template", xxhash64("license", "text")),
        "license",
        "template",
    )
    num_licenses = templates.select("license").distinct().count()
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))
    weight = col("tf") * nvl("idf", lit(1.0))
    terms_df = terms_df.withColumn("idf", 1 + log((1 + num_licenses) / (1 + doc_freq)))
    terms_df = terms_df.withColumn(
        "length", sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    )
    postings = collect_list(
        struct("license", "template", "length", weight.alias("template_weight"))
    )
    inverted_index_df = stored(
        terms_df.groupBy("term", "idf").agg(postings.alias("postings"))
    )
    inverted_index_df = (
        broadcast(inverted_index_df)
        if fits_broadcast(inverted_index_df)
        else inverted_index_df
    )

    vectors_df = _term_frequencies(passages_df.repartition("passage"), "passage").join(
        inverted_index_df, "term", "left"
    )
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("passage")))
    vectors_df = vectors_df.select(
        "passage", weight.alias("weight"), norm.alias("norm"), "postings"
    )
    shared_terms_df = vectors_df.select("passage", "weight", "norm", inline("postings"))
    cosine = F.round(
        F.sum(col("weight") * col("template_weight") / (col("norm") * col("length"))), 6
    )
    similarities_df = shared_terms_df.groupBy(
        "passage", "license", "template", "length"
    ).agg(cosine.alias("cosine"))
    match = _build_match_struct(
        F.round(col("cosine") * col("length"), 6), col("license"), col("cosine")
    )
    best_match = min_by(match, struct(-col("cosine"), match)).alias("match")
    return (
        similarities_df.filter(col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(best_match)
    )


def _build_match_struct(score: Column, license_id: Column, cosine: Column) -> Column:
    """Build a match struct that sorts the highest-scoring license first."""
    return struct(
        (-score).alias("doubt"),
        license_id.alias("license"),
        cosine.cast("double").alias("cosine"),
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Map each directory to the best license file (``above``) in it or in its nearest ancestor that has one."""
    license_dirs_df = files.filter("is_license_file").groupBy(
        col("directory").alias("ancestor")
    )
    license_dirs_df = license_dirs_df.agg(F.min(struct("match", "path")).alias("above"))
    depths = explode(sequence(lit(0), regexp_count("directory", lit("/")))).alias(
        "depth"
    )
    directories_df = files.select("directory").distinct().select("directory", depths)
    path_segments = F.slice(split("directory", "/"), 1, col("depth"))
    ancestors_df = directories_df.withColumn(
        "ancestor", array_join(array_append(path_segments, ""), "/")
    )
    candidates_df = skew_join(ancestors_df, license_dirs_df, ["ancestor"])
    return candidates_df.groupBy("directory").agg(
        max_by("above", "depth").alias("above")
    )
