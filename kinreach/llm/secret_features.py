"""What tells a secret from a string that only looks like one, as SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, nvl, regexp_replace

# Words of which names, settings and placeholders are made, but random keys are not.
COMMON_WORDS = """
access account action add address admin api app application array auth base basic bearer body buffer build cache call
change check class client code com config connection content context control count create current data date debug
default delete dev digest document dummy element enable env error event example expired factory fake false field file
filter find form function get group handler header hello here hidden home host http image index info input insert
instance invalid item json key length level line list load local log main manager max message method missing mode model
module name new node none null number object open option org output page param pass path place placeholder port private
process production project property provider public query read redacted release remove replace request required
resource response result return sample secret server service session set setting size source start state status store
stream string system table task test text the this time todo token true type undefined update url user util value
version view word world write your
""".split()

# How vendors start their keys, and the words that announce a secret or something harmless.
VENDOR_PREFIX_PATTERN = (
    r"^((AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_|github_pat_|glpat-"
    r"|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|npm_|hf_|-----BEGIN)"
)
SECRET_KEYWORD_PATTERN = "passw(or)?d|passphrase|(?<![a-z])pass|pwd|secret|token|key|credentials?|auth(orization)?|bearer|basic"
NON_SECRET_KEYWORD_PATTERN = "commit|sha[0-9]*|md5|hash|checksum|digest|integrity|etag|uuid|id|version|build|order|example|revision"

_SAMPLE_PATH_PATTERN = (
    r"(?i)(^|/)(tests?|examples?|samples?|fixtures?|docs?)/|[.-]lock\b|\.(md|sum)$"
)
_CONFIG_PATH_PATTERN = (
    r"(?i)config|settings|credentials|secrets|\.(env|ini|ya?ml|properties|pem|tfvars)$"
)
_CHAR_CLASS_TRANSITION_PATTERN = "[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"
_VOWEL_CONSONANT_TRANSITION_PATTERN = (
    "(?i)[aeiou](?=[a-z&&[^aeiou]])|[a-z&&[^aeiou]](?=[aeiou])"
)


def extract_secret_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    """The features of a candidate, given the text on both sides of it and its file's path. Null counts as empty."""
    value, before, after, path = (
        nvl(part, lit("")) for part in (value, before, after, path)
    )
    before = regexp_replace(before, r"[ \t]+", " ")
    length = greatest(F.length(value), lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    shape = [
        length,
        share("[0-9]"),
        share("[A-Z]"),
        share("[^A-Za-z0-9]"),
        share("[0-9a-fA-F]"),
        share(r"[./\\]"),
    ]
    transitions = [
        share(_CHAR_CLASS_TRANSITION_PATTERN),
        share(_VOWEL_CONSONANT_TRANSITION_PATTERN),
        share(r"(.)(?=\1)"),
    ]
    wording = [
        share("(?i)" + "|".join(sorted(COMMON_WORDS, key=len, reverse=True))),
        value.rlike(VENDOR_PREFIX_PATTERN),
    ]
    place = [path.rlike(_SAMPLE_PATH_PATTERN), path.rlike(_CONFIG_PATH_PATTERN)]
    neighbours = [
        before.rlike(rf"(?i)({SECRET_KEYWORD_PATTERN})( is)?\W{{1,6}}$|://[^\s/:]+:$"),
        before.rlike(rf"(?i)(?<![a-z])({NON_SECRET_KEYWORD_PATTERN})\W{{1,6}}$"),
        before.rlike(r"[=:] ?[\"']?$"),
        after.rlike(r"(?i)^[^\n]*\b(example|placeholder|dummy|fake|sample)\b"),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in [*shape, *transitions, *wording, *place, *neighbours]
        )
    )
