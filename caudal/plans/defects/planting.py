"""Inject defects without shuffling the table.

Target rows are first sampled by scanning only ``row_id`` and written to a manifest. The table is then
joined once to that manifest, whose size depends on the defects rather than on the size of the table.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from caudal.functions.draws import DEFAULT_SEED, RandomColumnGenerator
from caudal.operators.combine import lookup, union_by_name
from caudal.operators.sampling import exact_sample
from caudal.plans.defects.catalogue import standard_defects
from caudal.plans.defects.injectors import Defect, InjectionContext
from caudal.sources.schemas import BRANCHES, CUSTOMERS, KPIS, LOANS, TRANSACTIONS
from caudal.sources.storage import materialize, resolve_output_folder, replace_table
from caudal.sources.tables import read_table

MAX_BROADCAST_TARGETS = 100_000


def _null_donor_value() -> Column:
    return lit(None).cast("string").alias("donated")


def _with_donor_values(
    targets_df: DataFrame, df: DataFrame, defect: Defect, seed: int, salt: str
) -> DataFrame:
    """Assign target n the value of donor n from a second sample, or of the next donor if both are the same row."""
    candidates_df = df.select("row_id", col(defect.donor_column).alias("value"))
    donor = struct("draw_no", "row_id", "value")
    donors_df = exact_sample(candidates_df, defect.rows + 1, seed, salt).agg(
        sort_array(collect_list(donor))
    )
    default_donor, next_donor = (
        get("donors", (col("draw_no") + offset) % size("donors")) for offset in (-1, 0)
    )
    selected_donor = when(
        default_donor["row_id"] != col("row_id"), default_donor
    ).otherwise(next_donor)
    return targets_df.withColumn("donors", donors_df.scalar()).select(
        *targets_df.columns, selected_donor["value"].alias("donated")
    )


def sample_targets(
    df: DataFrame, defects: Mapping[int, Defect], seed: int
) -> DataFrame:
    """Build a manifest by sampling each defect's target rows independently, so a row may get several defects."""

    def sample_for_defect(defect_no: int, defect: Defect) -> DataFrame:
        eligible_df = df if defect.eligible is None else df.filter(defect.eligible)
        targets_df = exact_sample(
            eligible_df.select("row_id"), defect.rows, seed, f"defect {defect_no}"
        )
        targets_df = targets_df.select(
            lit(defect_no).alias("defect_no"), "row_id", "draw_no"
        )
        if defect.donor_column is None:
            return targets_df.select("*", _null_donor_value())
        return _with_donor_values(targets_df, df, defect, seed, f"donors {defect_no}")

    return union_by_name(
        sample_for_defect(defect_no, defect) for defect_no, defect in defects.items()
    )


def sample_disjoint_targets(
    df: DataFrame, defects: Mapping[int, Defect], seed: int
) -> DataFrame:
    """Build a manifest from consecutive slices of one sample, so no row is used twice as a target or donor.

    If there are too few rows, the last defects get fewer targets.
    """
    if any(defect.eligible is not None for defect in defects.values()):
        raise ValueError(
            "defects that share a sample can't have conditions of their own"
        )
    rows_per_target = {
        defect_no: 2 if defect.donor_column else 1
        for defect_no, defect in defects.items()
    }
    donor_columns = {defect.donor_column for defect in defects.values()} - {None}
    required_rows = sum(
        defect.rows * rows_per_target[defect_no]
        for defect_no, defect in defects.items()
    )
    sample_df = materialize(
        exact_sample(
            df.select("row_id", *donor_columns), required_rows, seed, "separate defects"
        )
    )

    def slice_sample(start: int, length: int) -> DataFrame:
        return sample_df.withColumn("draw_no", col("draw_no") - start).filter(
            col("draw_no").between(1, length)
        )

    manifest_dfs = []
    offset = 0
    sample_size = sample_df.count()
    for defect_no, defect in defects.items():
        num_targets = min(
            defect.rows, (sample_size - offset) // rows_per_target[defect_no]
        )
        targets_df = slice_sample(offset, num_targets).select(
            lit(defect_no).alias("defect_no"), "row_id", "draw_no"
        )
        if defect.donor_column:
            donors_df = slice_sample(offset + num_targets, num_targets).select(
                "draw_no", col(defect.donor_column).alias("donated")
            )
            manifest_dfs.append(lookup(targets_df, donors_df, ["draw_no"]))
        else:
            manifest_dfs.append(targets_df.select("*", _null_donor_value()))
        offset += num_targets * rows_per_target[defect_no]
    return union_by_name(manifest_dfs)


def apply_defects(
    df: DataFrame, defects: Mapping[int, Defect], manifest_df: DataFrame, seed: int
) -> DataFrame:
    """Apply the manifest to the table and add a ``defects`` column listing the defect numbers applied to each row."""
    injection_map = map_from_entries(
        collect_list(struct("defect_no", struct("draw_no", "donated")))
    )
    injections_df = manifest_df.groupBy("row_id").agg(injection_map.alias("_hits"))
    should_broadcast = (
        sum(defect.rows for defect in defects.values()) <= MAX_BROADCAST_TARGETS
    )
    corrupted_df = lookup(
        df, broadcast(injections_df) if should_broadcast else injections_df, ["row_id"]
    )
    for defect_no, defect in defects.items():
        injection = try_element_at("_hits", lit(defect_no))
        replacements = defect.change(
            InjectionContext(
                injection["draw_no"],
                injection["donated"],
                RandomColumnGenerator(seed, f"defect {defect_no}", "row_id"),
            )
        )
        corrupted_df = corrupted_df.withColumns(
            {
                name: when(injection.isNotNull(), value).otherwise(col(name))
                for name, value in replacements.items()
            }
        )
    defect_numbers = sort_array(map_keys("_hits")).cast("array<string>")
    return corrupted_df.select(
        *df.columns, concat_ws(",", defect_numbers).alias("defects")
    )


def manifest_path(folder: str, table_name: str) -> str:
    """Return the path of a table's defect manifest."""
    return f"{folder}/defect_manifest/table_name={table_name}"


def inject_defects(
    df: DataFrame, defects: Mapping[int, Defect], seed: int, path: str
) -> DataFrame:
    """Return the table with the defects injected, and write the manifest to ``path``."""
    return apply_defects(
        df, defects, replace_table(sample_targets(df, defects, seed), path), seed
    )


def _inject_standard_defects(
    spark: SparkSession, data_dir: str, out_dir: str | None, table_name: str, seed: int
) -> DataFrame:
    path = manifest_path(resolve_output_folder(spark, out_dir), table_name)
    return inject_defects(
        read_table(spark, data_dir, table_name),
        standard_defects(table_name),
        seed,
        path,
    )


def plant_customer_defects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject customer defects: null countries, future dates, duplicate ids, case drift and out-of-range scores."""
    return _inject_standard_defects(spark, data_dir, out_dir, CUSTOMERS, seed)


def plant_branch_defects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject branch defects: null countries, duplicate ids and case drift."""
    return _inject_standard_defects(spark, data_dir, out_dir, BRANCHES, seed)


def plant_transaction_defects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject transaction defects: approved zero amounts, null dates, orphan customer ids and negative amounts."""
    return _inject_standard_defects(spark, data_dir, out_dir, TRANSACTIONS, seed)


def plant_loan_defects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject loan defects: negative days past due, reversed dates, inflated balances, null rates and wrong buckets."""
    return _inject_standard_defects(spark, data_dir, out_dir, LOANS, seed)


def plant_kpi_defects(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Inject daily KPI defects: out-of-range ratios, zero portfolios, placeholder values and an unknown country."""
    return _inject_standard_defects(spark, data_dir, out_dir, KPIS, seed)
