"""Dataset pipelines: raw capture tables to train, validation and test rows for classifiers.

Each pipeline keeps its dataset's step order (the order changes the result):
cleaning, file-order or stratified splits, log scaling, standardization fitted
on training rows, SMOTE balancing of training rows, a validation split and
exact-size downsampling. Outputs are written below the shared folder: rows
partitioned by split, the ordered feature names, and the fitted state (moments,
vocabularies); the job returns the written rows.

Every row gets a ``row_id``: its position in file order among the cleaned input
rows, and ids after the largest original for synthetic rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import binarize, log_magnitude, numeric_columns
from flowlab.operators.clean import DropNullColumns, drop_columns, drop_null_rows, rename_positional
from flowlab.operators.features import CategoryCodes, EncodeLabel, OneHot, Standardize, l2_normalize_array, \
    vocabulary_frame
from flowlab.operators.ordering import every_nth, with_positions
from flowlab.operators.sampling import downsample_stratified, keep_exact, split_ordered, split_random, \
    split_stratified
from flowlab.operators.smote import interpolate, smote_draws
from flowlab.plans import iot as iot_plans
from flowlab.plans import unsw as unsw_plans
from flowlab.plans.flows import clean_ids18, flows, materialize_clean_ids18, training_batches
from flowlab.session import cut_lineage, job_dir
from flowlab.sources.sinks import new_run_dir, write_names, write_splits, write_table
from flowlab.sources.tables import read_conn_log_table, read_table

OUTPUT_COLUMNS = ["row_id", "split", "synthetic", "features", "label"]


# ---- shared steps ----------------------------------------------------------------

def largest_id(rows: DataFrame) -> int:
    return rows.agg(F.max("row_id")).first()[0] or 0


def validation_split(rows: DataFrame, stratified: bool, seed: int = 1337) -> DataFrame:
    """90/10 split of balanced training rows into 'train' and 'validation'."""
    if stratified:
        out = split_stratified(rows, [], "label", ["row_id"], 0.1, seed, purpose="validation_split")
    else:
        out = split_random(rows, [], ["row_id"], 0.1, seed, purpose="validation_split")
    return out.withColumn("split", F.when(F.col("split") == "test", "validation").otherwise("train"))


def keep_per_split(rows: DataFrame, keep: float, stratified: bool, seed: int = 1337) -> DataFrame:
    """Exactly ceil(keep * size) rows of each split, or a stratified fraction."""
    if keep >= 1:
        return rows
    if stratified:
        return downsample_stratified(rows, ["split"], "label", ["row_id"], keep, seed)
    return keep_exact(rows, ["split"], ["row_id"], keep, seed)


def balanced_splits(train: DataFrame, dim: int, id_base: int, stratified: bool, keep: float = 1.0, seed: int = 1337,
                    k: int = 5) -> DataFrame:
    """Training rows with balanced classes, split 90/10 into 'train' and 'validation' and thinned to ``keep`` of each.

    ``train`` has row_id, label and features; new rows get ids after ``id_base``.
    Which rows come, where they go and which of them stay is settled on ids and
    labels alone. Only new rows that stay are then made, so the search for
    neighbours follows what is kept. The result is the same as that of making all
    new rows first.
    """
    draws = smote_draws(train, "label", k, seed, "row_id", id_base)
    ids = train.select("row_id", "label", F.lit(False).alias("synthetic")).unionByName(
        draws.select("row_id", "label", F.lit(True).alias("synthetic")))
    kept = cut_lineage(keep_per_split(validation_split(ids, stratified, seed), keep, stratified, seed))
    chosen = cut_lineage(draws.join(kept.where("synthetic").select("row_id"), "row_id", "left_semi"))
    new = interpolate(train, chosen, ["row_id"], "label", "features", dim, k, "row_id")
    rows = train.select("row_id", "features").unionByName(new.select("row_id", "features"))
    return cut_lineage(kept.join(rows, "row_id").select(*OUTPUT_COLUMNS))


def finish(spark: SparkSession, name: str, rows: DataFrame, feature_names: Sequence[str],
           out_dir: str | None, extra: dict[str, DataFrame] | None = None, batches: DataFrame | None = None) -> DataFrame:
    """Write rows partitioned by split, the feature names, fitted state and training batches; return the written rows.

    Fitted state is small and goes to one file. Batches grow with the rows: they are written in parallel, in order.
    """
    root = new_run_dir(out_dir or job_dir(spark, name))
    write_names(spark, list(feature_names), root + "/feature_names")
    for label, frame in (extra or {}).items():
        write_table(frame.coalesce(1), f"{root}/{label}")
    if batches is not None:
        write_table(batches.repartitionByRange("batch_id").sortWithinPartitions("rank"), root + "/batches")
    write_splits(rows.select(*OUTPUT_COLUMNS), root + "/rows")
    written = spark.read.parquet(root + "/rows")
    return written.select(F.col("row_id").cast("long"), "split", "synthetic", "features", F.col("label").cast("int"))


def scaled_features(rows: DataFrame, names: Sequence[str], train_filter, log: bool = True):
    """ln(1+|x|) (optional), then standardization fitted on the rows ``train_filter`` selects."""
    if log:
        rows = rows.select(*[log_magnitude(c).alias(c) if c in names else F.col(c) for c in rows.columns])
    model = Standardize(list(names), []).fit(rows.filter(train_filter))
    return model.transform(rows, finite_only=False), model


def as_features(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    return rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in names]).cast("array<double>"))


# ---- CIC flow captures -----------------------------------------------------------

def prepare_ids17_binary(spark: SparkSession, base_dir: str, keep: float = 0.001, seed: int = 1337, k: int = 5,
                         out_dir: str | None = None) -> DataFrame:
    """ids17 captures to log-scaled, standardized, class-balanced train / validation / test rows."""
    df = flows(spark, base_dir, filesets=["ids17"])
    out, names, moments, batches = ids17_splits(df, numeric_columns(df.schema, exclude=("line_no",)), keep, seed, k)
    return finish(spark, "prepare_ids17_binary", out, names, out_dir, {"moments": moments}, batches)


def ids17_splits(df: DataFrame, measures: Sequence[str], keep: float = 0.001, seed: int = 1337,
                 k: int = 5) -> tuple[DataFrame, list[str], DataFrame, DataFrame]:
    """Split rows of one capture set, the names of their features, the scaler's moments and the training batches.

    ``df`` has capture, line_no, fileset, label and the measures. A measure with a missing value is dropped.
    """
    names = DropNullColumns(list(measures)).fit(df).kept
    rows = df.select("capture", "line_no", "fileset", binarize("label", "BENIGN").alias("label"), *names)
    rows = cut_lineage(split_ordered(rows, ["fileset"], ["capture", "line_no"], 0.8, position="row_id"))
    scaled, model = scaled_features(rows, names, F.col("split") == "train")
    scaled = cut_lineage(as_features(scaled, names))
    test = scaled.filter(F.col("split") == "test").select("row_id", "split", F.lit(False).alias("synthetic"),
                                                         "features", "label")
    train = balanced_splits(scaled.filter(F.col("split") == "train"), len(names), largest_id(rows), False, keep, seed, k)
    out = train.unionByName(test)
    batches = training_batches(train.filter(F.col("split") == "train").select("row_id", "label"), ["row_id"], 64, seed)
    return out, names, model.moments(), batches.select("batch_id", "rank", "row_id", "label")


def prepare_ids18_binary(spark: SparkSession, base_dir: str, every: int = 1, keep: float = 0.01, seed: int = 1337,
                         k: int = 5, out_dir: str | None = None) -> DataFrame:
    """ids18 and wide ids18 captures to cleaned, stratified, balanced train / validation / test rows.

    The cleaned table is stored once (committed with a marker) and reused by
    later runs.
    """
    cleaned = materialize_clean_ids18(spark, base_dir)
    names = [c for c in cleaned.columns if c not in ("capture", "line_no", "label")]
    # Stored before the split, which reads the rows several times and would number them anew each time.
    rows = cut_lineage(with_positions(cleaned, [], ["capture", "line_no"], name="row_id"))
    if every > 1:
        rows = every_nth(rows, every, position="row_id")
    rows = cut_lineage(split_stratified(rows, [], "label", ["capture", "line_no"], 0.2, seed))
    scaled, model = scaled_features(rows, names, F.col("split") == "train")
    scaled = as_features(scaled, names)
    test = scaled.filter(F.col("split") == "test").select("row_id", "split", F.lit(False).alias("synthetic"),
                                                         "features", "label")
    train = scaled.filter(F.col("split") == "train").select("row_id", "label", "features")
    if keep < 1:
        # Which rows stay is settled on ids and labels; only those get features.
        kept = downsample_stratified(rows.filter(F.col("split") == "train").select("row_id", "label"), [], "label",
                                     ["row_id"], keep, seed)
        train = train.join(kept.select("row_id"), "row_id", "left_semi")
    train = cut_lineage(train)
    out = balanced_splits(train, len(names), largest_id(rows), True, 1.0, seed, k).unionByName(test)
    return finish(spark, "prepare_ids18_binary", out, names, out_dir, {"moments": model.moments()})


DDOS19_DROPPED = ["flow_id", "src_ip", "src_port", "dst_ip", "timestamp", "dst_port", "similar_http"]


def prepare_ddos19_binary(spark: SparkSession, base_dir: str, every: int = 1, train_keep: float = 0.05,
                          test_keep: float = 0.01, seed: int = 1337, k: int = 5,
                          out_dir: str | None = None) -> DataFrame:
    """ddos19 training and test captures: thinned, cleaned, scaled with training moments, balanced, stratified."""
    both = drop_columns(flows(spark, base_dir, filesets=["ddos19_train", "ddos19_test"]), DDOS19_DROPPED)
    both = cut_lineage(with_positions(both, ["fileset"], ["capture", "line_no"], name="__pos"))
    source = both.filter(F.col("fileset") == "ddos19_train")
    source = every_nth(source, every, position="__pos") if every > 1 else source
    target = both.filter(F.col("fileset") == "ddos19_test")
    candidates = numeric_columns(both.schema, exclude=("line_no", "__pos"))
    names = DropNullColumns(candidates).fit(source).kept
    rows = source.unionByName(target).select(
        F.col("__pos").alias("__p"), "capture", "line_no", "fileset",
        binarize("label", "BENIGN").alias("label"), *names)
    rows = drop_null_rows(rows, names) if names else rows
    rows = with_positions(rows.withColumn("__all", F.lit(1)), ["__all"], ["fileset", "capture", "line_no"],
                          name="row_id")
    rows = cut_lineage(rows.withColumn("split", F.when(F.col("fileset") == "ddos19_train", "train")
                                       .otherwise("test")))
    scaled, model = scaled_features(rows, names, F.col("split") == "train")
    scaled = cut_lineage(as_features(scaled, names))
    test = scaled.filter(F.col("split") == "test").select("row_id", "split", F.lit(False).alias("synthetic"),
                                                         "features", "label")
    test = downsample_stratified(test, [], "label", ["row_id"], test_keep, seed) if test_keep < 1 else test
    train = balanced_splits(scaled.filter(F.col("split") == "train"), len(names), largest_id(rows), True, train_keep, seed, k)
    out = train.unionByName(test.select(*OUTPUT_COLUMNS))
    return finish(spark, "prepare_ddos19_binary", out, names, out_dir, {"moments": model.moments()})


# ---- connection logs -------------------------------------------------------------

IOT_DROPPED = ["ts", "uid", "orig_h", "orig_p", "resp_h", "resp_p", "service", "local_orig", "local_resp", "history"]


def prepare_iot_binary(spark: SparkSession, base_dir: str, skip: int = 0, limit: int | None = 99999, keep: float = 0.005,
                       seed: int = 1337, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Labelled connection logs to one-hot encoded, stratified, balanced rows (no log or scaling).

    Each log gives ``limit`` lines after the first ``skip``; with None all of them. The combined cleaned table is written before splitting.
    """
    logs = read_conn_log_table(spark, base_dir)
    sliced = iot_plans.slice_lines(logs, skip, limit, 0).drop("rank") if skip or limit is not None else logs
    mapped = drop_columns(sliced.withColumn("label", iot_plans.iot_attack(iot_plans.mapped_label("label"))), IOT_DROPPED)
    mapped = mapped.select(*[iot_plans.text_number(c).alias(c) if c in iot_plans.TEXT_NUMBERS else F.col(c)
                             for c in mapped.columns])
    encoder = OneHot(["proto", "conn_state"]).fit(mapped)
    numeric = [c for c in numeric_columns(mapped.schema, exclude=("line_no", "label"))]
    encoded = mapped.select("capture", "line_no", "label", *numeric, *encoder.indicators())
    names = numeric + encoder.indicator_names()
    cleaned = drop_null_rows(encoded, names + ["label"])
    cleaned = spark.read.parquet(write_table(cleaned, new_run_dir(job_dir(spark, "iot_combined"))))
    rows = with_positions(cleaned.withColumn("__all", F.lit(1)), ["__all"], ["capture", "line_no"], name="row_id")
    rows = cut_lineage(as_features(split_stratified(rows, [], "label", ["capture", "line_no"], 0.2, seed), names))
    test = rows.filter(F.col("split") == "test").select("row_id", "split", F.lit(False).alias("synthetic"),
                                                       "features", "label")
    train = balanced_splits(rows.filter(F.col("split") == "train"), len(names), largest_id(rows), False, keep, seed, k)
    out = train.unionByName(test)
    return finish(spark, "prepare_iot_binary", out, names, out_dir,
                  {"vocabulary": vocabulary_frame(spark, encoder.vocab)})


# ---- headerless shards -------------------------------------------------------------

UNSW_DROPPED = ["srcip", "sport", "dstip", "dsport", "stime", "ltime"]


def dictionary_names(spark: SparkSession, base_dir: str) -> list[str]:
    """Column names in position order from the side dictionary (lower-cased, spaces removed)."""
    rows = read_table(spark, base_dir, "feature_dictionary", ["position", "name"]).select(
        "position", unsw_plans.normalized_name(F.col("name")).alias("name")).orderBy("position").collect()
    return [r["name"] for r in rows]


def prepare_unsw_binary(spark: SparkSession, base_dir: str, keep: float = 0.001, seed: int = 1337, k: int = 5,
                        out_dir: str | None = None) -> DataFrame:
    """Headerless shards repaired, encoded, row-normalized and balanced into train / validation / test rows."""
    records = read_table(spark, base_dir, "unsw_records")
    names_from_dictionary = dictionary_names(spark, base_dir)
    data_cols = records.columns[:len(names_from_dictionary)]
    records = rename_positional(records.select(*data_cols, *[c for c in records.columns if c not in data_cols]),
                                names_from_dictionary + [c for c in records.columns if c not in data_cols])
    records = cut_lineage(with_positions(records.withColumn("__all", F.lit(1)), ["__all"], ["shard", "line_no"],
                                         name="row_id"))
    # The attack category is still there when rows with a dash or a null go, and is dropped after.
    repaired = drop_columns(unsw_plans.repaired_records(records), UNSW_DROPPED)
    kept_cols = [c for c in repaired.columns if c not in ("shard", "line_no", "row_id", "__all")]
    strings = [f.name for f in repaired.schema.fields if f.name in kept_cols and f.dataType.typeName() == "string"]
    no_dash = None
    for c in strings:
        cond = F.col(c) != F.lit("-")
        no_dash = cond if no_dash is None else no_dash & cond
    cleaned = drop_null_rows(repaired, kept_cols)
    cleaned = (cleaned.filter(no_dash) if no_dash is not None else cleaned).drop("attack_cat")
    numeric = numeric_columns(cleaned.schema, exclude=("line_no", "row_id", "label", "__all"))
    cleaned = cleaned.select(*[log_magnitude(c).alias(c) if c in numeric else F.col(c) for c in cleaned.columns])
    encoder = OneHot(["proto", "service", "state"]).fit(cleaned)
    names = numeric + encoder.indicator_names()
    rows = cleaned.select("row_id", "__all", "label", F.array(*[F.col(c).cast("double") for c in numeric]).alias("__n"),
                          encoder.indicator_array().alias("__i"))
    rows = rows.withColumn("features", l2_normalize_array(F.concat("__n", "__i")))
    rows = cut_lineage(split_ordered(rows, ["__all"], ["row_id"], 0.8, position="__order"))
    test = rows.filter(F.col("split") == "test").select("row_id", "split", F.lit(False).alias("synthetic"),
                                                       "features", "label")
    train = balanced_splits(rows.filter(F.col("split") == "train"), len(names), largest_id(rows), False, keep, seed, k)
    out = train.unionByName(test)
    return finish(spark, "prepare_unsw_binary", out, names, out_dir,
                  {"vocabulary": vocabulary_frame(spark, encoder.vocab)})


def prepare_unsw_multiclass(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training and testing sets for ten-class models: standardized numbers, category codes, one-hot targets.

    Everything is fitted on the training set; a testing class unseen there fails the job.
    """
    sets = read_table(spark, base_dir, "unsw_sets")
    training = sets.filter(F.col("set_name") == "training")
    numeric = numeric_columns(sets.schema, exclude=("id", "label"))
    model = Standardize(numeric, []).fit(training)
    codes = CategoryCodes(unsw_plans.CATEGORIES).fit(training)
    classes = EncodeLabel("attack_cat").fit(training)
    scaled = classes.transform(codes.transform(model.transform(sets, finite_only=False)))
    out = scaled.select("set_name", "id",
                        F.array(*[F.col(c).cast("double") for c in numeric],
                                *[F.col(f"{c}_code").cast("double") for c in unsw_plans.CATEGORIES]).alias("features"),
                        "class", "target", F.col("label").cast("int"))
    root = new_run_dir(out_dir or job_dir(spark, "prepare_unsw_multiclass"))
    write_table(model.moments().coalesce(1), root + "/scaler")
    write_table(codes.vocabulary, root + "/codes")
    write_table(classes.vocabulary.select(F.col("code").alias("position"), F.col("value").alias("name")), root + "/classes")
    write_names(spark, numeric + [f"{c}_code" for c in unsw_plans.CATEGORIES], root + "/feature_names")
    write_table(out, root + "/rows", partition_by=["set_name"])
    return spark.read.parquet(root + "/rows").select("set_name", "id", "features", "class", "target", "label")
