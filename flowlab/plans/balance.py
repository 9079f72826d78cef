"""Class balance jobs on flow records: nearest neighbours within a class and SMOTE.

Input rows are the distinct ddos19_train flows whose six size and timing
measures are all finite, each as ln(1 + |x|); the class is the 0/1 attack
label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.functions.columns import binarize, is_finite, log_magnitude
from flowlab.operators.neighbors import approx_knn_within_class, knn_within_class
from flowlab.operators.smote import smote
from flowlab.plans.flows import attack_flag, flows

NEIGHBOUR_MEASURES = ["total_fwd_packets", "total_bwd_packets", "total_length_fwd_packets",
                      "total_length_bwd_packets", "fwd_packet_length_max", "flow_iat_mean"]
KEY = ["capture", "line_no"]


def neighbour_rows(spark: SparkSession, base_dir: str, filesets=("ddos19_train",), per_fileset_benign=False) -> DataFrame:
    df = flows(spark, base_dir, filesets=list(filesets) if filesets else None,
               columns=[*KEY, "fileset", "label", *NEIGHBOUR_MEASURES])
    cond = None
    for c in NEIGHBOUR_MEASURES:
        ok = is_finite(F.col(c).cast("double"))
        cond = ok if cond is None else cond & ok
    attack = attack_flag() if per_fileset_benign else binarize("label", "BENIGN")
    return df.filter(cond).select(*KEY, attack.alias("attack"),
                                  F.array(*[log_magnitude(c) for c in NEIGHBOUR_MEASURES]).alias("features"))


def knn_within_class_flows(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Each flow row's k nearest rows of the same label by Euclidean distance (exact; ties by key)."""
    rows = neighbour_rows(spark, base_dir)
    return knn_within_class(rows, KEY, "attack", "features", len(NEIGHBOUR_MEASURES), k)


def approx_knn_within_class_flows(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Approximately the k nearest same-label rows, over all capture sets at once."""
    rows = neighbour_rows(spark, base_dir, filesets=None, per_fileset_benign=True)
    return approx_knn_within_class(rows, KEY, "attack", "features", len(NEIGHBOUR_MEASURES), k)


def smote_balance(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 1337) -> DataFrame:
    """Classes balanced with synthetic rows interpolated between same-class neighbours."""
    rows = neighbour_rows(spark, base_dir)
    return smote(rows, KEY, "attack", "features", len(NEIGHBOUR_MEASURES), k, seed).select(
        "row_key", "synthetic", "attack", "features")
