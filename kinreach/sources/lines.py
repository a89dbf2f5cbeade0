"""Parsers for the three text inputs: the id map, the conversion log and tag files.

Each parser takes a DataFrame with a ``line`` column and passes the remaining (partition) columns through.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from kinreach.functions.tags import extract_tag_item
from kinreach.functions.text import LineFormat, strip_ends, trim

# Separators, field counts and field positions of the three formats.
IDMAP_FORMAT = LineFormat("\t", min_fields=2)
IDMAP_FIELDS = {"agsid": 0, "aguserid": 1}
MATCH_FORMAT = LineFormat("\t", min_fields=25)
MATCH_FIELDS = {"line_cid": 0, "agsid": 6, "evid": 11, "channel": 23, "device": 24}
TAG_FORMAT = LineFormat(",", min_fields=2, max_fields=2)
TAG_FIELDS = {"uid": 0, "tag": 1}


def get_malformed_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return the malformed lines that the parsers below drop."""
    return lines.filter(~line_format.is_well_formed(col("line")))


def parse_id_pairs(idmap_lines: DataFrame) -> DataFrame:
    """Parse the advertiser-side id (agsid) and the bid-side cookie id (aguserid) from each line.

    Either id may be empty, and the mapping is many-to-many. Duplicates are kept: downstream operators deduplicate
    where it is cheapest, for instance after sampling.
    """
    return _parse(idmap_lines, IDMAP_FORMAT, IDMAP_FIELDS, trimmed=True)


def conversions(match_lines: DataFrame) -> DataFrame:
    """Parse each line into a positively labelled row, keeping duplicates. Attribution uses the partition's cid, not line_cid."""
    return _parse(match_lines, MATCH_FORMAT, MATCH_FIELDS, trimmed=True).withColumn(
        "label", lit(1)
    )


def parse_tag_entries(tag_lines: DataFrame) -> DataFrame:
    """Parse the uid and tag from each line, without trimming or deduplicating."""
    return _parse(tag_lines, TAG_FORMAT, TAG_FIELDS, trimmed=False)


def parse_tags_for_publishing(tag_lines: DataFrame) -> DataFrame:
    """Parse like ``parse_tag_entries``, but keep malformed lines as tags with a null uid for the publisher to quarantine."""
    line = col("line")
    well_formed = col("well_formed")
    uid = when(well_formed, TAG_FORMAT.field(line, TAG_FIELDS["uid"]))
    tag = when(well_formed, TAG_FORMAT.field(line, TAG_FIELDS["tag"])).otherwise(line)
    flagged = tag_lines.withColumn("well_formed", TAG_FORMAT.is_well_formed(line))
    return flagged.withColumns({"uid": uid, "tag": tag}).drop("line", "well_formed")


def unpack_tags(entries: DataFrame) -> DataFrame:
    """Replace the ``tag`` column with the body, campaign id, version and timestamp extracted from it."""
    tag = col("tag")
    items = {
        "tag_cid": extract_tag_item(tag, "C"),
        "version": extract_tag_item(tag, "V"),
        "stamp": extract_tag_item(tag, "T"),
    }
    return entries.withColumns({"body": strip_ends(tag), **items}).drop("tag")


def _parse(
    lines: DataFrame, line_format: LineFormat, positions: dict[str, int], trimmed: bool
) -> DataFrame:
    line = col("line")
    fields = {
        name: line_format.field(line, position) for name, position in positions.items()
    }
    # Well-formed lines have every field. Making them non-nullable stops joins adding null checks that re-split the line.
    columns = {
        name: coalesce(trim(field) if trimmed else field, lit(""))
        for name, field in fields.items()
    }
    return (
        lines.filter(line_format.is_well_formed(line)).withColumns(columns).drop("line")
    )
