"""Streaming jobs over the bronze partner feed. None of them stores an unmasked document."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from firmlake.functions.documents import (
    foreign_rank,
    is_foreign_rank,
    is_masked_all_nines,
)
from firmlake.operators.cleaning import RAW_DOCUMENT, normalise_partners
from firmlake.operators.history_reads import get_active_companies
from firmlake.operators.sequences import Sequences
from firmlake.operators.summary import DEFAULT_TARGET, TargetRule, flag_companies
from firmlake.operators.validation import filter_valid_rows
from firmlake.plans.lake import Lake
from firmlake.schemas import (
    COMPANIES,
    GOLD_METRICS,
    KEY,
    LOADED_AT,
    MEMBERSHIP_KEY,
    MONTH,
    PARTNERS,
)
from firmlake.storage.keyed import KeyedTable
from firmlake.storage.layout import sorted_copy
from firmlake.streaming.job import (
    StreamJob,
    append_and_lookup,
    append_batch,
    deduplicate_stream,
)

MATCH_TOLERANCE = timedelta(hours=24)


class NewMemberships(StreamJob):
    """Emits each membership once, with its document masked and its first load timestamp."""

    feeds = ("socios",)

    def writers(self, partners: DataFrame) -> list[DataStreamWriter]:
        """Deduplicate with one state row per membership. The feed must arrive in load-time order."""
        first_loaded = F.min(LOADED_AT).alias("first_loaded")
        deduplicated = deduplicate_stream(
            normalise_partners(partners), MEMBERSHIP_KEY, first_loaded
        )
        return [self._each_batch("memberships", deduplicated, self._store, "update")]

    def result(self) -> DataFrame:
        """Return all memberships emitted so far."""
        return self.lake.table("memberships").read()

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        append_batch(self.lake.table("memberships"), batch_df, batch_label)


class GoldRefresh(StreamJob):
    """Incrementally updates the monthly partner summary for the active companies in a history table.

    Partners are deduplicated per month, so a batch only increments a company's count and the members
    of a large cooperative are never recounted. Partners whose masked document is all nines are
    tracked individually in ``undecided``, as a later duplicate may still change their foreign flag.
    """

    feeds = ("socios",)

    def __init__(
        self, lake: Lake, history: DataFrame, target: TargetRule = DEFAULT_TARGET
    ):
        super().__init__(lake)
        self._companies = sorted_copy(get_active_companies(history, "cod_porte"), KEY)
        self._target = target

    def writers(self, partners: DataFrame) -> list[DataStreamWriter]:
        """Deduplicate partners across batches. Late rows count towards their own month."""
        rank = when(
            is_masked_all_nines(col("documento_socio")), foreign_rank(col(RAW_DOCUMENT))
        )
        monthly_partners = normalise_partners(partners).select(
            *MEMBERSHIP_KEY, MONTH, rank.alias("rank")
        )
        deduplicated = deduplicate_stream(monthly_partners, monthly_partners.columns)
        return [self._each_batch("gold", deduplicated, self._store, "update")]

    def result(self) -> DataFrame:
        """Return one row per month and active company with partners in that month."""
        return self._summary().read()

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        undecided_key = when(col("rank").isNotNull(), struct(*MEMBERSHIP_KEY)).alias(
            "undecided"
        )
        min_rank = F.min("rank").alias("rank")
        batch_counts = batch_df.groupBy(KEY, MONTH, undecided_key).agg(
            count("*").alias("partners"), min_rank
        )
        partner_count = when(col("undecided").isNull(), F.sum("partners")).otherwise(1)
        arrivals_table = self.lake.table("arrivals", MONTH, sorted_by=KEY)
        lookup = append_and_lookup(
            arrivals_table, batch_counts, batch_label, [KEY, MONTH]
        )
        totals = (
            lookup.rows.groupBy(KEY, MONTH, "undecided")
            .agg(partner_count.alias("partners"), min_rank)
            .groupBy(KEY, MONTH)
            .agg(
                F.sum("partners").alias("qtde_socios"),
                (count_if(is_foreign_rank(col("rank"))) > 0).alias(
                    "flag_socio_estrangeiro"
                ),
            )
        )
        flagged = flag_companies(
            self._companies.filter(lookup.touched), totals, self._target
        )
        self._summary().upsert(flagged.select(MONTH, KEY, *GOLD_METRICS), batch_label)

    def _summary(self) -> KeyedTable:
        return self._keyed("monthly_summary", [KEY, MONTH])


class PartnerCompanyMatch(StreamJob):
    """Flags whether each partner load has a matching company load within 24 hours.

    A stream-stream join would buffer unmatched rows until the watermark passes and never emit the
    final ones. This job writes them immediately and updates them if the company arrives later.
    """

    feeds = ("socios", "empresas")

    def writers(
        self, partners: DataFrame, companies: DataFrame
    ) -> list[DataStreamWriter]:
        """Union the valid rows of both feeds, which do not need to be synchronised."""
        partner_loads, company_loads = (
            filter_valid_rows(df, entity).select(
                KEY, MONTH, LOADED_AT, lit(entity.name).alias("entity")
            )
            for entity, df in ((PARTNERS, partners), (COMPANIES, companies))
        )
        return [
            self._each_batch("matches", partner_loads.union(company_loads), self._store)
        ]

    def result(self) -> DataFrame:
        """Return one row per month, company and partner load timestamp."""
        return self._matches().read()

    def _store(self, batch_df: DataFrame, batch_label: str) -> None:
        batch_counts = batch_df.groupBy(*batch_df.columns).count()
        loads_table = self.lake.table("loads", MONTH, sorted_by=KEY)
        loads = append_and_lookup(
            loads_table, batch_counts, batch_label, [KEY, MONTH]
        ).rows
        self._matches().upsert(match_loads(loads), batch_label)

    def _matches(self) -> KeyedTable:
        return self._keyed("matches", [KEY, MONTH, LOADED_AT])


def match_loads(loads: DataFrame, tolerance: timedelta = MATCH_TOLERANCE) -> DataFrame:
    """Match each partner load to the earliest company load within ``tolerance``, by key and month.

    Partner loads sort at the start of their tolerance window, before any company load with that
    timestamp. The next company load in that order is the only candidate, which avoids a range join.
    """
    tolerance_micros = tolerance // timedelta(microseconds=1)
    is_company = col("entity") == COMPANIES.name
    loaded_micros = unix_micros(LOADED_AT)
    sort_key = when(is_company, loaded_micros * 2 + 1).otherwise(
        (loaded_micros - tolerance_micros) * 2
    )
    within_tolerance = unix_micros("next_company") <= loaded_micros + tolerance_micros
    return (
        Sequences.of(loads.withColumn("position", sort_key), [KEY, MONTH], "position")
        .with_later(next_company=(F.min, when(is_company, col(LOADED_AT))))
        .result()
        .filter(~is_company)
        .groupBy(MONTH, KEY, LOADED_AT)
        .agg(
            F.sum("count").alias("partner_rows"),
            (count_if(within_tolerance) > 0).alias("matched"),
            F.min(when(within_tolerance, col("next_company"))).alias("company_loaded"),
        )
    )
