"""Readers that conform the assessment, occurrence and basin exports.

Each takes the raw DataFrame (as read by ``tables.read_table`` or from any other
source with the same columns) and returns the conformed table.  Column roles are
chosen from the columns present, so a source that names a column differently or
omits an optional one still conforms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatscape.functions import MISSING_TOKENS, missing_to_null, normalize_key, parse_number
from threatscape.sources.tables import ASSESSMENTS_SCHEMA, normalize_headers

# Candidate columns for each occurrence role; the first one present wins.
SPECIES_CANDIDATES = ("species", "scientificname", "scientific_name")
LATITUDE_CANDIDATES = ("decimallatitude", "decimal_latitude", "latitude", "lat")
LONGITUDE_CANDIDATES = ("decimallongitude", "decimal_longitude", "longitude", "lon")
COUNTRY_CANDIDATES = ("country", "countrycode")

# Range-table column aliases, applied after header normalisation.
RANGE_ALIASES = {
    "sci_name": "scientific_name",
    "class": "class_name",
    "order_": "order_name",
    "family": "family_name",
    "genus": "genus_name",
    "shape_area": "range_area",
    "shape_leng": "range_length",
    "shape_length": "range_length",
}

# The conformed range record, in order, with its type.
RANGE_COLUMNS = (
    ("scientific_name", "string"), ("category", "string"), ("class_name", "string"),
    ("order_name", "string"), ("family_name", "string"), ("genus_name", "string"),
    ("presence", "double"), ("origin", "double"), ("seasonal", "double"),
    ("legend", "string"), ("marine", "string"), ("terrestria", "string"),
    ("freshwater", "string"), ("range_area", "double"), ("range_length", "double"),
    ("yrcompiled", "double"), ("source_file", "string"),
)
RANGE_NUMERIC = tuple(n for n, t in RANGE_COLUMNS if t == "double")


def first_present(columns, candidates) -> str | None:
    present = set(columns)
    return next((c for c in candidates if c in present), None)


def load_assessments(raw: DataFrame) -> DataFrame:
    """Assessments with missing tokens nulled and the species key added.

    One row per input row, all declared columns kept in order.  Text columns go
    through the missing rule; ``scientific_name_clean`` is the trimmed,
    lower-cased name.
    """
    df = normalize_headers(raw)
    cols = []
    for field in ASSESSMENTS_SCHEMA.fields:
        if field.name in df.columns:
            source_type = df.schema[field.name].dataType.simpleString()
            if field.dataType.simpleString() == "string":
                c = missing_to_null(F.col(field.name).cast("string"))
            elif source_type == "string":
                # Text exports: missing tokens first, then a cast that gives null on bad input.
                c = missing_to_null(F.col(field.name)).try_cast(field.dataType)
            else:
                c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in {f.name for f in ASSESSMENTS_SCHEMA.fields}]
    out = df.select(*cols, *extra)
    return out.withColumn("scientific_name_clean", normalize_key("scientific_name"))


def names_species(raw: DataFrame) -> bool:
    """Whether an occurrence source has a column that names the species."""
    return first_present(normalize_headers(raw).columns, SPECIES_CANDIDATES) is not None


def load_occurrences(raw: DataFrame, *keep: str) -> DataFrame:
    """Sightings with a species key and parseable coordinates.

    Headers are lower-cased; species, latitude, longitude and country come from
    the first present candidate column.  Rows without a species are dropped; when
    both coordinate columns exist, rows whose coordinates do not parse are dropped
    too; without them no country counts either.  No range check is applied.  Columns
    named in ``keep`` stay as they are.
    """
    df = normalize_headers(raw)
    species = first_present(df.columns, SPECIES_CANDIDATES)
    if species is None:
        raise ValueError("occurrence source has no species column")
    lat = first_present(df.columns, LATITUDE_CANDIDATES)
    lon = first_present(df.columns, LONGITUDE_CANDIDATES)
    country = first_present(df.columns, COUNTRY_CANDIDATES)
    key_col = F.col("gbifid").cast("long") if "gbifid" in df.columns else F.lit(None).cast("long")
    out = df.select(
        key_col.alias("gbifid"),
        normalize_key(missing_to_null(F.col(species))).alias("scientific_name_clean"),
        (parse_number(missing_to_null(F.col(lat))) if lat else F.lit(None).cast("double")).alias("latitude"),
        (parse_number(missing_to_null(F.col(lon))) if lon else F.lit(None).cast("double")).alias("longitude"),
        (missing_to_null(F.col(country)) if country and lat and lon else F.lit(None).cast("string")).alias("country"),
        *keep,
    ).where(F.col("scientific_name_clean").isNotNull())
    if lat and lon:
        out = out.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return out


def conform_range_table(raw: DataFrame, source_name: str) -> DataFrame:
    """A delimited range table (such as the basin table) as conformed range records.

    Headers normalised and aliased; all text goes through the missing rule;
    measures and presence codes are parsed as numbers; absent columns are null;
    ``source_file`` is ``source_name``.  Flags stay text.  A table without a
    species-name column gives no records.
    """
    df = normalize_headers(raw)
    by_target: dict[str, list[str]] = {}
    for c in df.columns:
        by_target.setdefault(RANGE_ALIASES.get(c, c), []).append(c)
    if "scientific_name" not in by_target:
        empty = df.select(*(F.lit(None).cast(typ).alias(name) for name, typ in RANGE_COLUMNS))
        return empty.limit(0)
    cols = []
    for name, typ in RANGE_COLUMNS:
        if name == "source_file":
            cols.append(F.lit(source_name).alias(name))
            continue
        if name == "legend" and name not in by_target:
            cols.append(F.lit(None).cast("string").alias(name))
            continue
        sources = by_target.get(name, [])
        if not sources:
            cols.append(F.lit(None).cast(typ).alias(name))
            continue
        # Colliding aliases (shape_leng and shape_length) are taken in listed order.
        texts = [missing_to_null(F.col(s).cast("string")) for s in sources]
        text = texts[0] if len(texts) == 1 else F.coalesce(*texts)
        cols.append((parse_number(text) if typ == "double" else text).alias(name))
    return df.select(*cols)


# ----------------------------------------------------------------- portable SQL
# The same rules in portable SQL (DuckDB dialect) over the raw tables, used to
# check the Spark readers.  Unicode white space is spelled out because RE2's \s
# is ASCII only.
_SQL_SPACE = (r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
              r"\x{0085}\x{001C}-\x{001F}]")
_SQL_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _sql_missing(c: str) -> str:
    return f"CASE WHEN {c} = '' OR {c} IN ({_SQL_TOKENS}) THEN NULL ELSE {c} END"


def _sql_strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')"


def _sql_number(c: str) -> str:
    t = _sql_strip(c)
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN CAST({t} AS DOUBLE) "
            f"WHEN regexp_full_match(lower({t}), '[+-]?(inf|infinity)') "
            f"THEN CASE WHEN starts_with({t}, '-') THEN -'Infinity'::DOUBLE ELSE 'Infinity'::DOUBLE END END")


ASSESSMENTS_WITH_KEY_SQL = (
    "SELECT "
    + ", ".join(_sql_missing(f.name) + f" AS {f.name}" if f.dataType.simpleString() == "string" else f.name
                for f in ASSESSMENTS_SCHEMA.fields)
    + ", lower(" + _sql_strip(_sql_missing("scientific_name")) + ") AS scientific_name_clean FROM assessments"
)

OCCURRENCE_SIGHTINGS_SQL = (
    "SELECT * FROM (SELECT gbifID AS gbifid, "
    f"lower({_sql_strip(_sql_missing('species'))}) AS scientific_name_clean, "
    f"{_sql_number(_sql_missing('decimalLatitude'))} AS latitude, "
    f"{_sql_number(_sql_missing('decimalLongitude'))} AS longitude, "
    f"{_sql_missing('countryCode')} AS country FROM occurrences) s "
    "WHERE scientific_name_clean IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
)
