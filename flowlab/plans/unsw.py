"""Jobs over the headerless flow shards (``unsw_records``), their column dictionary and the
training / testing sets (``unsw_sets``): repairs, normalisation, encoders, the wiring layer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlab.functions.columns import clean_text, is_finite, log_magnitude, numeric_columns, replace_pattern
from flowlab.operators.clean import flag_at_least
from flowlab.operators.features import (CategoryCodes, EncodeLabel, apply_masks_expr, l2_normalize,
                                        wiring_masks_expr)
from flowlab.session import job_dir
from flowlab.sources.sinks import new_run_dir, write_table
from flowlab.sources.tables import read_table

CATEGORIES = ["proto", "service", "state"]
NORMALIZED = ["dur", "sbytes", "dbytes", "spkts", "dpkts", "sload", "dload"]
_INTEGER = r"^[+-]?[0-9]+$"
_ANY_SPACE = r"[\s\p{Z}]+"


def normalized_name(c: Column) -> Column:
    """Lower-cased with all white space (ends and inner) removed."""
    return F.lower(F.regexp_replace(c, _ANY_SPACE, ""))


def column_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary rows turned into normalized column names, checked against the shard columns."""
    dictionary = read_table(spark, base_dir, "feature_dictionary", ["position", "name"])
    record_columns = read_table(spark, base_dir, "unsw_records").columns
    named = dictionary.select("position", F.col("name").alias("raw_name"), normalized_name(F.col("name")).alias("name"))
    same = Window.partitionBy("name")
    return named.select("position", "raw_name", "name", F.col("name").isin(record_columns).alias("in_records"),
                        (F.count(F.lit(1)).over(same) > 1).alias("duplicate"))


COLUMN_DICTIONARY_SQL = """
WITH n AS (SELECT position, name AS raw_name, lower(regexp_replace(name, '[\\s\\p{Z}]+', '', 'g')) AS name
           FROM feature_dictionary),
c AS (SELECT column_name FROM (DESCRIBE SELECT * FROM unsw_records))
SELECT position, raw_name, name, name IN (SELECT column_name FROM c) AS in_records,
       count(*) OVER (PARTITION BY name) > 1 AS duplicate
FROM n
"""


def clean_attack_category(c: str = "attack_cat") -> Column:
    x = F.col(c)
    return F.when(x.isNull(), F.lit("normal")).otherwise(replace_pattern(clean_text(x), "backdoors", "backdoor"))


def repaired_records(df: DataFrame) -> DataFrame:
    """The shard repairs as one projection over all columns."""
    login = F.col("is_ftp_login")
    filled_login = F.when(login.isNull() | F.isnan(login), F.lit(0.0)).otherwise(login)
    cmd = F.col("ct_ftp_cmd")
    repairs = {
        "attack_cat": clean_attack_category(),
        "ct_flw_http_mthd": F.coalesce(F.col("ct_flw_http_mthd"), F.lit(0.0)),
        "is_ftp_login": flag_at_least(filled_login, 1),
        "ct_ftp_cmd": F.when(cmd == F.lit(" "), F.lit(0).cast("long")).when(cmd.rlike(_INTEGER),
                                                                            cmd.try_cast("long")),
        "service": F.when(F.col("service") == F.lit("-"), F.lit("None")).otherwise(F.col("service")),
    }
    return df.select(*[repairs[c].alias(c) if c in repairs else F.col(c) for c in df.columns])


def clean_unsw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard rows repaired: missing values filled and flagged, attack categories cleaned, unknown services named."""
    df = read_table(spark, base_dir, "unsw_records")
    out = repaired_records(df)
    return out.select("shard", "line_no", "proto", "state", "service", "ct_flw_http_mthd", "is_ftp_login",
                      "ct_ftp_cmd", "attack_cat", "label")


CLEAN_UNSW_RECORDS_SQL = r"""
SELECT shard, line_no, proto, state, CASE WHEN service = '-' THEN 'None' ELSE service END AS service,
  coalesce(ct_flw_http_mthd, 0) AS ct_flw_http_mthd,
  CASE WHEN (CASE WHEN is_ftp_login IS NULL OR isnan(is_ftp_login) THEN 0 ELSE is_ftp_login END) >= 1 THEN 1 ELSE 0 END
    AS is_ftp_login,
  CASE WHEN ct_ftp_cmd = ' ' THEN 0 WHEN regexp_full_match(ct_ftp_cmd, '[+-]?[0-9]+') THEN TRY_CAST(ct_ftp_cmd AS BIGINT)
  END AS ct_ftp_cmd,
  CASE WHEN attack_cat IS NULL THEN 'normal'
       ELSE replace(lower(regexp_replace(attack_cat, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'backdoors', 'backdoor')
  END AS attack_cat,
  label
FROM unsw_records
"""


def row_l2_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven numeric shard features scaled to unit Euclidean length per row (zero rows stay zero)."""
    df = read_table(spark, base_dir, "unsw_records", ["shard", "line_no", *NORMALIZED])
    cond = None
    for c in NORMALIZED:
        ok = is_finite(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    return df.filter(cond).select("shard", "line_no", l2_normalize(NORMALIZED).alias("features"))


ROW_L2_NORMALIZE_SQL = """
WITH d AS (SELECT shard, line_no, dur::DOUBLE AS a, sbytes::DOUBLE AS b, dbytes::DOUBLE AS c, spkts::DOUBLE AS e,
                  dpkts::DOUBLE AS f, sload::DOUBLE AS g, dload::DOUBLE AS h FROM unsw_records
           WHERE isfinite(dur) AND sbytes IS NOT NULL AND dbytes IS NOT NULL AND spkts IS NOT NULL
             AND dpkts IS NOT NULL AND isfinite(sload) AND isfinite(dload)),
n AS (SELECT *, sqrt(a*a + b*b + c*c + e*e + f*f + g*g + h*h) AS norm FROM d)
SELECT shard, line_no, CASE WHEN norm = 0 THEN [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
  ELSE [a / norm, b / norm, c / norm, e / norm, f / norm, g / norm, h / norm] END AS features FROM n
"""


def category_codes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """proto, service and state as their rank among the training set's sorted values (-1 when unseen)."""
    sets = read_table(spark, base_dir, "unsw_sets", ["set_name", "id", *CATEGORIES])
    codes = CategoryCodes(CATEGORIES).fit(sets.filter(F.col("set_name") == "training"))
    path = new_run_dir(out_dir or job_dir(spark, "category_codes"))
    write_table(codes.vocabulary, path + "/vocabulary")
    return codes.transform(sets).select("set_name", "id", *[f"{c}_code" for c in CATEGORIES])


def _code_sql(c: str) -> str:
    return (f"coalesce((SELECT code FROM v_{c} WHERE v_{c}.value = s.{c}), -1)")


CATEGORY_CODES_SQL = "WITH " + ",\n".join(
    f"v_{c} AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code "
    f"FROM (SELECT DISTINCT {c} AS value FROM unsw_sets WHERE set_name = 'training' AND {c} IS NOT NULL))"
    for c in CATEGORIES) + "\nSELECT set_name, id, " + ", ".join(
    f"{_code_sql(c)} AS {c}_code" for c in CATEGORIES) + " FROM unsw_sets s"


def encode_attack_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attack classes as sorted integer codes and one-hot targets fitted on the training set.

    A testing class absent from training fails the job.
    """
    sets = read_table(spark, base_dir, "unsw_sets", ["set_name", "id", "attack_cat"])
    encoder = EncodeLabel("attack_cat").fit(sets.filter(F.col("set_name") == "training"))
    return encoder.transform(sets).select("set_name", "id", "attack_cat", "class", "target")


ENCODE_ATTACK_LABELS_SQL = """
WITH v AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT attack_cat AS value FROM unsw_sets WHERE set_name = 'training')),
k AS (SELECT count(*) AS n FROM v)
SELECT s.set_name, s.id, s.attack_cat, v.code AS class,
       list_transform(range(k.n), lambda i: CASE WHEN i = v.code THEN 1.0 ELSE 0.0 END) AS target
FROM unsw_sets s JOIN v ON v.value = s.attack_cat, k
"""


def set_features(df: DataFrame) -> list[str]:
    """Numeric features of the training / testing sets in table order (id and label excluded)."""
    return numeric_columns(df.schema, exclude=("id", "label"))


# Wirings that one copy of a record meets at a time.
TRIALS_PER_BLOCK = 1_000


def cosine_interactions_by_trial(spark: SparkSession, base_dir: str, search_id: str | None = None) -> DataFrame:
    """Each trial's wiring applied to each record: products of cosines of ln(1+|x|) inputs.

    The result has a row for every trial and record. Trials are joined as data,
    in blocks, so neither their number nor that of the records is limited.
    """
    trials = read_table(spark, base_dir, "trials", ["trial_id", "search_id", "n_wires", "edges"])
    if search_id is None:
        first = trials.agg(F.min("search_id").alias("s")).first()
        search_id = first["s"] if first else None
    chosen = trials.filter(F.col("search_id") == search_id)
    blocks = 1 + chosen.count() // TRIALS_PER_BLOCK
    wirings = chosen.select("trial_id", wiring_masks_expr(F.col("edges"), F.col("n_wires")).alias("masks"),
                            F.pmod(F.xxhash64("trial_id"), F.lit(blocks)).alias("block"))
    sets = read_table(spark, base_dir, "unsw_sets")
    cosines = F.array(*[F.cos(log_magnitude(c)) for c in set_features(sets)])
    records = sets.select("set_name", "id", cosines.alias("cosines"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    return records.join(wirings, "block").select(
        "trial_id", "set_name", "id", apply_masks_expr(F.col("masks"), F.col("cosines")).alias("outputs"))
