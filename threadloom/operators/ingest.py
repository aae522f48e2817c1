"""Parsing raw JSON dump lines into clean (kind, period, author, community, post id) rows.

Every line either becomes one clean row or one quarantined row with the
reason it was refused: 'not_json' when it is not one JSON object, then
'no_author' when the author is missing or JSON null, then 'deleted_author'
when it is exactly '[deleted]'. Strings are read as strings and a JSON number
in a string field comes through as its decimal text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadloom.functions.periods import dump_kind, dump_month, dump_year
from threadloom.functions.text import DELETED_AUTHOR, post_id_of_link

CORRUPT = "_unparsed"
RECORD = T.StructType([
    T.StructField("author", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])
# Strict JSON: no single quotes, no unquoted names, no NaN, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}
OUTCOMES = ("clean", "refused")
STORED_BY = ["outcome", "kind", "year", "month"]
INGEST_COLUMNS = ["kind", "year", "month", "author", "community", "id"]


def parse_dump_lines(lines: DataFrame) -> DataFrame:
    """Each (file, line) with its kind, period, parsed fields and refusal reason (NULL when kept)."""
    rec = F.from_json(F.col("line"), RECORD, JSON_OPTIONS)
    parsed = lines.select("file", "line", rec.alias("r"))
    is_object = F.col("r").isNotNull() & F.col(f"r.{CORRUPT}").isNull() & F.col("line").rlike(r"^\s*\{")
    # Nothing may follow the object: neither a further value nor a bracket that closes the array around it early.
    is_object &= F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    is_object &= F.json_array_length(F.concat(F.lit("["), "line", F.lit(",0]"))) == 2
    reason = (F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json"))
              .when(F.col("r.author").isNull(), F.lit("no_author"))
              .when(F.col("r.author") == F.lit(DELETED_AUTHOR), F.lit("deleted_author")))
    kind = dump_kind("file")
    return parsed.select(
        "file", "line", kind.alias("kind"), dump_year("file").alias("year"), dump_month("file").alias("month"),
        F.col("r.author").alias("author"), F.col("r.community").alias("community"),
        F.when(kind == "comment", post_id_of_link(F.col("r.link_id"))).otherwise(F.col("r.id")).alias("id"),
        reason.alias("reason"))


def stored_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines as one table: ``outcome`` tells clean rows from refused lines, and only the latter keep their text."""
    refused = F.col("reason").isNotNull()
    kept = [F.when(~refused, F.col(c)).alias(c) for c in ("author", "community", "id")]
    return parsed.select(F.when(refused, OUTCOMES[1]).otherwise(OUTCOMES[0]).alias("outcome"), "kind", "year", "month",
                         "file", *kept, F.when(refused, F.col("line")).alias("line"), "reason")


def clean_rows(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("outcome") == OUTCOMES[0]).select(*INGEST_COLUMNS)


def refused_lines(stored: DataFrame) -> DataFrame:
    return stored.where(F.col("outcome") == OUTCOMES[1]).select("file", "line", "reason")


def line_counts(stored: DataFrame, listed: DataFrame) -> DataFrame:
    """Files, lines, kept and refused lines of every listed (year, month, kind), 0 where no file came."""
    counts = stored.groupBy("year", "month", "kind").agg(
        F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("outcome") == OUTCOMES[0]).alias("kept"), F.count_if(F.col("outcome") == OUTCOMES[1]).alias("refused"))
    return listed.join(counts, ["year", "month", "kind"], "left").na.fill(0, ["files", "lines", "kept", "refused"])


def ingest_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file", "line", "reason")


_PARSED_SQL = """
SELECT file, line,
       CASE WHEN starts_with(file, 'RS_') THEN 'post' WHEN starts_with(file, 'RC_') THEN 'comment' END AS kind,
       TRY_CAST(NULLIF(regexp_extract(file, '_(\\d{4})-(\\d{2})', 1), '') AS INTEGER) AS year,
       TRY_CAST(NULLIF(regexp_extract(file, '_(\\d{4})-(\\d{2})', 2), '') AS INTEGER) AS month,
       ok, j ->> 'author' AS author, j ->> 'community' AS community,
       CASE WHEN starts_with(file, 'RC_') THEN replace(j ->> 'link_id', 't3_', '') ELSE j ->> 'id' END AS id
FROM (SELECT file, line, ok, CASE WHEN ok THEN line ELSE '{}' END AS j
      FROM (SELECT file, line, coalesce(json_valid(line), false) AND json_type(CASE WHEN json_valid(line)
                                THEN line ELSE '{}' END) = 'OBJECT' AS ok
            FROM dump_lines) AS v) AS d
"""

INGEST_DUMPS_SQL = f"""
SELECT kind, year, month, author, community, id FROM ({_PARSED_SQL}) AS p
WHERE ok AND author IS NOT NULL AND author <> '[deleted]'
"""

DUMP_LINE_REJECTS_SQL = f"""
SELECT file, line, CASE WHEN NOT ok THEN 'not_json' WHEN author IS NULL THEN 'no_author'
                        ELSE 'deleted_author' END AS reason
FROM ({_PARSED_SQL}) AS p
WHERE NOT ok OR author IS NULL OR author = '[deleted]'
"""

INGEST_MANIFEST_MONTHS_SQL = f"""
WITH m AS (SELECT DISTINCT CAST(v[2:5] AS INTEGER) AS year, CAST(v[7:8] AS INTEGER) AS month
           FROM (SELECT regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS v FROM dump_manifest) AS t WHERE regexp_full_match(v, '_\\d{{4}}-\\d{{2}}')),
p AS (SELECT *, ok AND author IS NOT NULL AND author <> '[deleted]' AS kept FROM ({_PARSED_SQL}) AS q)
SELECT m.year, m.month, k.kind, count(DISTINCT p.file) AS files, count(p.file) AS lines,
       count(*) FILTER (p.file IS NOT NULL AND p.kept) AS kept, count(*) FILTER (p.file IS NOT NULL AND NOT coalesce(p.kept, false)) AS refused
FROM m CROSS JOIN (VALUES ('post'), ('comment')) AS k(kind)
LEFT JOIN p ON p.year = m.year AND p.month = m.month AND p.kind = k.kind
GROUP BY m.year, m.month, k.kind
"""
