"""Finding and redacting credentials. Only SQL functions run over the corpus, and redaction shuffles nothing.

A generous pattern picks *candidates* from the whole text: private key blocks, values that are assigned or follow a
keyword, and long tokens that are no plain words. A random forest, trained on labelled findings, then removes the false
positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kinreach.llm.forest import Forest, fit_forest
from kinreach.llm.frames import private_name, stored
from kinreach.llm.secret_features import SECRET_KEYWORD_PATTERN, extract_secret_features

REDACTION_PLACEHOLDER = "[SECRET]"
CONTEXT_CHARACTERS = 40

_KEY_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
_PRIVATE_KEY_PATTERN = rf"-----BEGIN {_KEY_LABEL_PATTERN}[^-]*+(?:-(?!-)[^-]*+){{0,8}}-----END {_KEY_LABEL_PATTERN}"
_VALUE_PATTERN = r"""(?!/)[!-~&&[^"'`,;:&=<>(){}\[\]]]{6,}+"""
_ASSIGNED_VALUE_PATTERN = rf"""(?<=[=:]["']?){_VALUE_PATTERN}"""
_LONG_TOKEN_PATTERN = (
    r"(?=[\w+/.-]{16})(?=[\w+/.-]*?(?:[0-9]|[a-z][A-Z]|[A-Z]{8}))[\w+/.-]{15,}[\w+/-]"
)
_BASE64_PADDING_PATTERN = r"""(?:={1,2}+(?![\w"']?\w))?"""
# A look-behind cannot span any number of blanks, so a match includes the lead from a keyword or sign up to its value.
_SEPARATOR_PATTERN = r"""[ \t]++(?:(?i:is)(?:[ \t]++|(?=[=:])))?(?:[=:][ \t]*+)?["']?"""
_PREFIXED_VALUE_PATTERN = rf"(?=[ \t])(?<=[=:]|(?i:{SECRET_KEYWORD_PATTERN})){_SEPARATOR_PATTERN}(?:{_PRIVATE_KEY_PATTERN}|{_VALUE_PATTERN}{_BASE64_PADDING_PATTERN})"
CANDIDATE_PATTERN = rf"{_PREFIXED_VALUE_PATTERN}|(?<![\w+/.-])(?:{_PRIVATE_KEY_PATTERN}|(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}){_BASE64_PADDING_PATTERN})"


def train_secret_forest(
    findings: DataFrame,
    max_findings: int = 100_000,
    trees: int = 30,
    depth: int = 10,
    model_path: str | None = None,
) -> Forest:
    """Fit on reviewed findings: ``value``, the text ``before`` and ``after`` it, ``path`` and ``is_secret``.

    Repeated findings count once and those without a label not at all. Of more than ``max_findings``, that many are
    chosen by hash. Both labels must occur. The model is kept in ``model_path`` if given, for ``load_forest``.
    """
    inputs = ["value", "before", "after", "path"]
    labelled = findings.select(
        *inputs, col("is_secret").cast("boolean").alias("label")
    ).dropna(subset="label")
    sample = labelled.distinct().orderBy(xxhash64(*inputs), "label").limit(max_findings)
    examples = stored(
        sample.select(
            extract_secret_features(*map(col, inputs)).alias("features"), "label"
        )
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("the findings must include both secrets and false positives")
    return fit_forest(examples, trees, depth, model_path)


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = "path", threshold: float = 0.5
) -> DataFrame:
    """Replace in ``text`` every candidate whose probability reaches ``threshold``, and leave the rest as it is.

    Adds ``n_candidates``, ``n_secrets`` and ``secrets``, which lists each ``value`` with its ``probability``. ``path``
    names the column of file paths, if there is one. A null text has no candidates and stays null.
    """
    docs, parts = _with_scored_parts(docs, forest, path)

    def is_secret(part: Column) -> Column:
        return part["probability"] >= threshold

    def redacted(part: Column) -> Column:
        return concat_ws(
            "",
            part["gap"],
            when(is_secret(part), REDACTION_PLACEHOLDER).otherwise(part["value"]),
        )

    secrets = transform(
        F.filter(parts, is_secret),
        lambda part: part.dropFields("gap", "before", "after"),
    )
    results = {
        "text": when(
            col("text").isNotNull(), array_join(transform(parts, redacted), "")
        ),
        "n_candidates": (size(parts) - 1).cast("long"),
        "n_secrets": size(secrets).cast("long"),
        "secrets": secrets,
    }
    return docs.withColumns(results).drop(parts)


def find_secret_candidates(
    docs: DataFrame, forest: Forest, path: str | None = "path"
) -> DataFrame:
    """A row per candidate, for review: with ``is_secret`` added, it is input for ``train_secret_forest``.

    Has ``doc_id``, ``path``, ``start`` in characters from 0, ``value``, ``before``, ``after`` and ``probability``.
    """
    docs, parts = _with_scored_parts(
        docs.select("doc_id", "text", _path_column(path).alias("path")), forest, "path"
    )
    numbered = docs.select(
        "doc_id", "path", parts, monotonically_increasing_id().alias("row")
    )
    found = numbered.select(
        "doc_id", "path", "row", posexplode(parts).alias("index", "part")
    )
    found = found.select("*", "part.*").filter(col("value").isNotNull())
    found = stored(found.withColumn("gap", length("gap")).drop("part"))
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("row").orderBy("index")
    )
    start = (end - length("value")).alias("start")
    return found.select(
        "doc_id", "path", start, "value", "before", "after", "probability"
    )


def _path_column(path: str | None) -> Column:
    return (col(path) if path else lit(None)).cast("string")


def _with_scored_parts(
    docs: DataFrame, forest: Forest, path: str | None
) -> tuple[DataFrame, str]:
    """Add a column, whose name is returned, that cuts each text into parts: a ``gap`` and then a judged ``value``.

    The last part is the rest of the text and has no value.
    """
    values, gaps, parts = map(private_name, ("values", "gaps", "parts"))
    text = nvl("text", lit(""))
    reach = lit(CONTEXT_CHARACTERS)

    def in_context(gap: Column, index: Column) -> Column:
        match = get(values, index)
        earlier = get(values, index - 1)
        lead = regexp_extract(match, f"^{_SEPARATOR_PATTERN}", 0)
        value = regexp_replace(match, f"^{_SEPARATOR_PATTERN}", "")
        before = when(
            match.isNotNull(), concat(right(concat_ws("", earlier, gap), reach), lead)
        )
        gap = concat_ws("", gap, lead)
        after = left(get(gaps, index + 1), reach)
        return struct(
            gap.alias("gap"),
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
        )

    def judged(part: Column) -> Column:
        features = extract_secret_features(
            part["value"], part["before"], part["after"], _path_column(path)
        )
        probability = transform(
            array(features), lambda computed: forest.probability(computed)
        )[0]
        return part.withField(
            "probability", when(part["value"].isNotNull(), probability)
        )

    docs = docs.withColumn(values, regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0))
    docs = docs.withColumn(
        gaps,
        when(size(values) > 0, split(text, CANDIDATE_PATTERN)).otherwise(array(text)),
    )
    return (
        docs.withColumn(parts, transform(transform(gaps, in_context), judged)).drop(
            values, gaps
        ),
        parts,
    )
