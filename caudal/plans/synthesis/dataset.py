"""End-to-end synthetic dataset build: generate the tables, inject defects, publish and report row counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from caudal import bank
from caudal.functions.dates import month_start
from caudal.functions.draws import DEFAULT_SEED
from caudal.plans.defects.catalogue import standard_defects
from caudal.plans.defects.planting import apply_defects, sample_targets, manifest_path
from caudal.plans.medallion.publish import count_table_rows
from caudal.plans.synthesis.countries import scale_countries, load_standard_countries
from caudal.plans.synthesis.dimensions import draw_branches, draw_customers
from caudal.plans.synthesis.kpis import draw_daily_kpis
from caudal.plans.synthesis.loans import draw_loans, with_random_delinquency
from caudal.plans.synthesis.profile import PORTFOLIO_PER_LOAN
from caudal.plans.synthesis.spine import build_spine
from caudal.plans.synthesis.transactions import draw_transactions
from caudal.session import run_concurrently
from caudal.sources.catalog import Schema
from caudal.sources.schemas import (
    BRANCHES,
    TABLE_COLUMNS,
    COUNTRIES,
    CUSTOMERS,
    KPIS,
    LOANS,
    TRANSACTIONS,
)
from caudal.sources.storage import (
    resolve_bank_output_folder,
    materialize,
    replace_table,
)
from caudal.sources.tables import read_table, table_path


class _Publisher:
    """Injects the standard defects into a clean table, writes their manifest and overwrites the catalog table."""

    def __init__(
        self, spark: SparkSession, schema: str, folder: str, seed: int, prefix: str
    ):
        self._schema = Schema(spark, schema, folder)
        self._folder = folder
        self._seed = seed
        self._prefix = prefix
        self._tables: dict[str, DataFrame] = {}
        self._manifests: dict[str, DataFrame] = {}

    def publish(
        self,
        table: str,
        clean_df: DataFrame,
        candidates: DataFrame | None = None,
        **partition_cols: Column,
    ) -> DataFrame:
        defects = standard_defects(table, self._prefix)
        targets = sample_targets(
            clean_df if candidates is None else candidates, defects, self._seed
        )
        self._manifests[table] = replace_table(
            targets, manifest_path(self._folder, table)
        )
        dirty_df = apply_defects(clean_df, defects, self._manifests[table], self._seed)
        output_df = dirty_df.select(
            *TABLE_COLUMNS[table],
            *[col.alias(name) for name, col in partition_cols.items()],
        )
        self._tables[table] = self._schema.publish(
            table, output_df, list(partition_cols)
        )
        return self._tables[table]

    def publish_facts(
        self, table: str, clean_df: DataFrame, row_count: int, **partition_cols: Column
    ) -> None:
        """Publish a fact table, sampling targets from its contiguous row IDs to avoid regenerating it per defect."""
        self.publish(
            table,
            clean_df,
            clean_df.sparkSession.range(1, row_count + 1).toDF("row_id"),
            **partition_cols,
        )

    def report(self) -> DataFrame:
        defect_counts = count_table_rows(self._manifests).withColumnRenamed(
            "row_count", "defects_planted"
        )
        return count_table_rows(self._tables).join(defect_counts, "table_name")


def build_bank(
    countries: DataFrame,
    folder: str,
    seed: int = DEFAULT_SEED,
    schema: str = "gold",
    prefix: str = bank.ID_PREFIX,
) -> DataFrame:
    """Build the five bank tables from country settings and return their row and defect counts.

    The tables are stored in ``folder`` and published in ``schema``. Each depends only on the settings and
    the seed and is fully overwritten, so the build is idempotent and can be rerun after a failure.
    Facts are generated from the dirty customers but the clean branches, so that a corrupted branch ID
    produces orphaned fact rows. Transactions are partitioned by ``transaction_month``.
    """
    spark = countries.sparkSession
    publisher = _Publisher(spark, schema, folder, seed, prefix)
    countries = replace_table(countries, table_path(folder, COUNTRIES))

    def build_customers() -> DataFrame:
        clean_df = materialize(
            draw_customers(build_spine(countries, F.col("customers")), seed, prefix)
        )
        return publisher.publish(CUSTOMERS, clean_df)

    def build_branches() -> DataFrame:
        clean_df = materialize(
            draw_branches(build_spine(countries, F.col("branches")), seed, prefix)
        )
        publisher.publish(BRANCHES, clean_df)
        return clean_df

    customers, branches = run_concurrently(spark, build_customers, build_branches)

    def build_transactions() -> None:
        transactions = draw_transactions(customers, branches, countries, seed)
        month = month_start("transaction_date")
        publisher.publish_facts(
            TRANSACTIONS,
            transactions.rows,
            transactions.row_count(),
            transaction_month=month,
        )

    def build_loans() -> None:
        spine = build_spine(
            countries, floor(F.col("base_portfolio") / PORTFOLIO_PER_LOAN)
        )
        # Materialize to split the stage: codegen for all random columns yields a method too large to JIT-compile.
        loans = materialize(draw_loans(spine, customers, seed, prefix=prefix))
        publisher.publish_facts(
            LOANS, with_random_delinquency(loans, customers, seed), loans.count()
        )

    def build_kpis() -> None:
        publisher.publish(KPIS, materialize(draw_daily_kpis(countries, seed)))

    run_concurrently(spark, build_transactions, build_loans, build_kpis)
    return replace_table(publisher.report(), f"{folder}/build_report")


def build_bank_dataset(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    schema: str = "gold",
    scale: float = 1.0,
    prefix: str = bank.ID_PREFIX,
) -> DataFrame:
    """Generate the five bank tables, inject defects, publish them and return their row and defect counts.

    Settings come from the country table in ``data_dir``, or from the defaults if no directory is given.
    ``scale`` multiplies the customer count and the portfolio size.
    """
    countries = (
        read_table(spark, data_dir, COUNTRIES)
        if data_dir
        else load_standard_countries(spark)
    )
    folder = resolve_bank_output_folder(spark, out_dir, data_dir)
    return build_bank(scale_countries(countries, scale), folder, seed, schema, prefix)
