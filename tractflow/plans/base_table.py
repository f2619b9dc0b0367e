"""The analytics base table: census tracts crossed with borough-year-offense facts.

Borough facts (E: evictions, K: complaints, G: graduation) are joined on
(borough, relative year); every tract with a known label is then joined to
all fact rows of its borough. The facts are tiny aggregates - bounded by
boroughs x years x categories however large the raw tables grow - so the
final join broadcasts them after a row-count check and the tract side never
shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tractflow.operators.relational import bounded_broadcast, enrich, join_all
from tractflow.operators.sampling import keyed_sample
from tractflow.plans import aggregates, wide
from tractflow.sources.schemas import CENSUS_MEASURES

FACT_COLUMNS = ["borough", "relative_data_year", "annual_evictions_x_borough", "complaint_type",
                "annual_complaint_counts", "annual_grad_n", "annual_dropped_out_n"]
ABT_COLUMNS = FACT_COLUMNS + CENSUS_MEASURES
KEY_COLUMNS = ["census_tract", "relative_data_year", "complaint_type"]
# Keyed complaint sample used by the sampled variant: 2% of complaint numbers, seed '0'.
SAMPLE_FRACTION = 0.02
SAMPLE_SEED = "0"


def borough_year_facts(evictions: DataFrame, crime: DataFrame, grads: DataFrame,
                       schools: DataFrame) -> DataFrame:
    """E, K and G inner-joined on (borough, relative year); NULL keys never match."""
    e = aggregates.evictions_by_borough_year(evictions)
    k = aggregates.complaints_by_borough_year_type(crime)
    g = aggregates.graduation_by_borough_year(grads, schools)
    return join_all([e, k, g], ["borough", "relative_data_year"]).select(*FACT_COLUMNS)


def panel_from_facts(census: DataFrame, facts: DataFrame, labelled: bool = True) -> DataFrame:
    """Each labelled tract (or each tract) joined to every fact row of its borough, tract id kept first."""
    tracts = aggregates.census_features(census, labelled)
    facts, _ = bounded_broadcast(facts)
    joined = tracts.join(facts, "borough", "inner")
    return joined.select("census_tract", *ABT_COLUMNS)


def abt_panel_keyed(census: DataFrame, evictions: DataFrame, crime: DataFrame,
                    grads: DataFrame, schools: DataFrame) -> DataFrame:
    """The base table with the tract id, keyed by (tract, relative year, category)."""
    return panel_from_facts(census, borough_year_facts(evictions, crime, grads, schools))


def abt_panel(census: DataFrame, evictions: DataFrame, crime: DataFrame, grads: DataFrame,
              schools: DataFrame) -> DataFrame:
    """The 40-column base table (tract id dropped)."""
    return abt_panel_keyed(census, evictions, crime, grads, schools).drop("census_tract")


def abt_panel_sampled(census: DataFrame, evictions: DataFrame, crime: DataFrame,
                      grads: DataFrame, schools: DataFrame,
                      fraction: float = SAMPLE_FRACTION, seed: str = SAMPLE_SEED) -> DataFrame:
    """The base table with complaint counts from a keyed sample, not scaled up."""
    sample = keyed_sample(crime, "cmplnt_num", fraction, seed)
    facts = borough_year_facts(evictions, sample, grads, schools)
    return panel_from_facts(census, facts).drop("census_tract")



def abt_by_borough(census: DataFrame, evictions: DataFrame, crime: DataFrame,
                   grads: DataFrame, schools: DataFrame) -> DataFrame:
    """Base table, borough version: one row per labelled tract with the wide borough pivots.

    Tracts are inner-joined on borough to the wide eviction (by relative
    year), complaint (by year-category label) and graduation (by measure and
    relative year) tables. The pivots have one row per borough, so they are
    broadcast after a size check.
    """
    return enrich(aggregates.census_features(census), [
        (wide.evictions_by_borough_year_wide(evictions), "borough", "inner"),
        (wide.complaints_by_borough_label_wide(crime), "borough", "inner"),
        (wide.graduation_by_borough_year_wide(grads, schools), "borough", "inner")])


def abt_by_tract(census: DataFrame, blocks: DataFrame, evictions: DataFrame, crime: DataFrame,
                 grads: DataFrame, schools: DataFrame) -> DataFrame:
    """Base table, tract version: tract pivots left-joined, borough graduation pivots inner-joined.

    Tracts keep their row when no eviction or complaint point fell in their
    box: those pivot cells stay NULL, while a tract that is present has 0 in
    the periods it lacks.
    """
    return enrich(aggregates.census_features(census), [
        (wide.evictions_by_tract_year_wide(blocks, evictions), "census_tract", "left"),
        (wide.complaints_by_tract_label_wide(blocks, crime), "census_tract", "left"),
        (wide.graduation_by_borough_year_wide(grads, schools), "borough", "inner")])
