"""Runnable jobs: each reads the raw sources from a folder and returns a result DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet file per
source (``census.parquet``, ``crime.parquet``, ...). Jobs that write tables
or models put them under the session's work folder (see
``tractflow.session.work_dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.models import evaluation, trees
from tractflow.plans import (
    aggregates, base_table, bias, comparison, current, features, modeling, prepare, quality, ranking, reports,
    setup, split, tracts, wide,
)
from tractflow.session import cut_lineage, output_path, source_id
from tractflow.sources.schemas import SOURCES
from tractflow.sources.tables import read_source
from tractflow.streaming import counts as streaming


def _src(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, root, n) for n in names]


# Yearly aggregates ---------------------------------------------------------

def evictions_by_borough_year(spark: SparkSession, root: str) -> DataFrame:
    """Evictions per borough and year relative to 2022, 2018-2022."""
    return aggregates.evictions_by_borough_year(*_src(spark, root, "evictions"))


def complaints_by_borough_year_type(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per borough, year relative to 2021 and offense category, 2017-2021."""
    return aggregates.complaints_by_borough_year_type(*_src(spark, root, "crime"))


def complaints_by_borough_year_type_sampled(spark: SparkSession, root: str) -> DataFrame:
    """Complaint counts per borough, relative year and category estimated from a 2% sample."""
    return aggregates.complaints_by_borough_year_type_sampled(*_src(spark, root, "crime"))


def complaints_by_borough_label(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per borough and year-category label from 2017 on."""
    return aggregates.complaints_by_borough_label(*_src(spark, root, "crime"))


def graduation_by_borough_year(spark: SparkSession, root: str) -> DataFrame:
    """Graduates and dropouts per school borough and cohort relative to 2006."""
    return aggregates.graduation_by_borough_year(*_src(spark, root, "grad_outcomes", "hs_info"))


def graduation_by_tract(spark: SparkSession, root: str) -> DataFrame:
    """Graduates and dropouts per school census tract over all cohorts."""
    return aggregates.graduation_by_tract(*_src(spark, root, "grad_outcomes", "hs_info"))


def school_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rows with school borough, tract and building, ordered by tract."""
    return aggregates.school_outcomes(*_src(spark, root, "grad_outcomes", "hs_info"))


def census_features(spark: SparkSession, root: str) -> DataFrame:
    """Tract census measures for tracts with a known child-poverty label."""
    return aggregates.census_features(*_src(spark, root, "census"))


# Wide forms ----------------------------------------------------------------

def evictions_by_borough_year_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per borough, one eviction-count column per relative year -4..0."""
    return wide.evictions_by_borough_year_wide(*_src(spark, root, "evictions"))


def complaints_by_borough_label_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per borough, one complaint-count column per year-category label 2017-2022."""
    return wide.complaints_by_borough_label_wide(*_src(spark, root, "crime"))


def graduation_by_borough_year_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per borough, graduate and dropout sums per relative cohort year."""
    return wide.graduation_by_borough_year_wide(*_src(spark, root, "grad_outcomes", "hs_info"))


def evictions_by_tract_year_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per tract, one eviction-count column per year 2017-2023."""
    return wide.evictions_by_tract_year_wide(*_src(spark, root, "census_block", "evictions"))


def complaints_by_tract_label_wide(spark: SparkSession, root: str) -> DataFrame:
    """One row per tract, one complaint-count column per year-category label."""
    return wide.complaints_by_tract_label_wide(*_src(spark, root, "census_block", "crime"))


# Tract boxes and the range join -------------------------------------------

def tract_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and point count per tract, largest count first."""
    return tracts.tract_boxes(*_src(spark, root, "census_block"))


def eviction_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct eviction coordinates with counts."""
    return tracts.eviction_points(*_src(spark, root, "evictions"))


def eviction_box_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct eviction coordinates matched to every tract box holding them."""
    return tracts.eviction_box_pairs(*_src(spark, root, "census_block", "evictions"))


def complaint_box_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct complaint coordinates matched to every tract box holding them."""
    return tracts.complaint_box_pairs(*_src(spark, root, "census_block", "crime"))


def incident_tract_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint and eviction coordinate placed in exactly one tract."""
    return tracts.incident_tract_lookup(*_src(spark, root, "census_block", "crime", "evictions"))


def complaint_points(spark: SparkSession, root: str) -> DataFrame:
    """Distinct complaint coordinates and year-category labels from 2017 on."""
    return tracts.complaint_points(*_src(spark, root, "crime"))


def tract_eviction_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every census tract with its all-years eviction count inside its box."""
    return tracts.tract_eviction_totals(*_src(spark, root, "census", "census_block", "evictions"))


def evictions_by_tract_year(spark: SparkSession, root: str) -> DataFrame:
    """Evictions per tract and calendar year."""
    return tracts.evictions_by_tract_year(*_src(spark, root, "census_block", "evictions"))


def complaints_by_tract_label(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per tract and year-category label from 2017 on."""
    return tracts.complaints_by_tract_label(*_src(spark, root, "census_block", "crime"))


# Base table ----------------------------------------------------------------

_ABT_SOURCES = ("census", "evictions", "crime", "grad_outcomes", "hs_info")


def abt_panel(spark: SparkSession, root: str) -> DataFrame:
    """The 40-column analytics base table."""
    return base_table.abt_panel(*_src(spark, root, *_ABT_SOURCES))


def abt_panel_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The base table keyed by tract, relative year and offense category."""
    return base_table.abt_panel_keyed(*_src(spark, root, *_ABT_SOURCES))


def abt_by_borough(spark: SparkSession, root: str) -> DataFrame:
    """Base table, borough version: each tract with the wide borough pivots."""
    return base_table.abt_by_borough(*_src(spark, root, *_ABT_SOURCES))


def abt_by_tract(spark: SparkSession, root: str) -> DataFrame:
    """Base table, tract version: tract pivots by coordinates plus borough graduation pivots."""
    return base_table.abt_by_tract(*_src(spark, root, "census", "census_block", "evictions",
                                        "crime", "grad_outcomes", "hs_info"))


def abt_panel_sampled(spark: SparkSession, root: str) -> DataFrame:
    """The base table with complaint counts from a 2% keyed sample, not scaled up."""
    return base_table.abt_panel_sampled(*_src(spark, root, *_ABT_SOURCES))


# Reports -----------------------------------------------------------------------

def tract_complaint_rates(spark: SparkSession, root: str) -> DataFrame:
    """Complaints per 1,000 residents for each census tract and year-category label."""
    return reports.tract_complaint_rates(*_src(spark, root, "census", "census_block", "crime"))


def tract_indicator_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each census measure with the complaint and eviction rates of tracts."""
    rates = reports.tract_rates(*_src(spark, root, "census", "census_block", "crime", "evictions"))
    return reports.tract_indicator_correlations(rates)


def borough_overview(spark: SparkSession, root: str) -> DataFrame:
    """People, child poverty, complaints, evictions, graduation and advertised city jobs of each borough."""
    return reports.borough_overview(*_src(spark, root, "census", "crime", "evictions", "grad_outcomes", "hs_info", "jobs"))


def tract_match_audit(spark: SparkSession, root: str) -> DataFrame:
    """Evictions per borough by whether the tract boxes agree with the recorded tract."""
    return reports.tract_match_audit(*_src(spark, root, "census_block", "evictions"))


def tract_offense_profile(spark: SparkSession, root: str) -> DataFrame:
    """Offenses that are more common in a tract than its total would suggest."""
    return reports.tract_offense_profile(*_src(spark, root, "census_block", "crime"))


def school_neighbourhoods(spark: SparkSession, root: str) -> DataFrame:
    """Graduation and dropout shares of each high school beside the measures of its tract."""
    census, blocks, crime, evictions = _src(spark, root, "census", "census_block", "crime", "evictions")
    rates = reports.tract_rates(census, blocks, crime, evictions)
    return reports.school_neighbourhoods(*_src(spark, root, "hs_info", "grad_outcomes"), census, rates)


def complaints_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every complaint, typed; unreadable records are set aside in a table of their own."""
    crime, = _src(spark, root, "crime")
    return current.complaints_current(spark, crime, output_path(spark, "complaints_current", root),
                                      f"complaints_current_{source_id(root)}")


# Data quality ----------------------------------------------------------------

def abt_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the base table."""
    return quality.null_profile(abt_panel(spark, root))


def abt_sparse_columns(spark: SparkSession, root: str) -> DataFrame:
    """Base-table columns with more than 5% missing values."""
    return quality.sparse_columns(abt_panel(spark, root))


def abt_by_tract_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the tract version of the base table, sparse columns marked."""
    return quality.sparsity_report(abt_by_tract(spark, root))


def abt_missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Row counts per combination of missing base-table columns."""
    return quality.missing_patterns(abt_panel(spark, root))


def source_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Blank, unparseable and parsed counts of every parsed source column."""
    names = list(quality.AUDITED_COLUMNS)
    return quality.source_parse_audit(dict(zip(names, _src(spark, root, *names))))


# Source setup ----------------------------------------------------------------

def raw_table_setup(spark: SparkSession, root: str) -> DataFrame:
    """Declare the seven sources as tables in one database and probe each."""
    return setup.raw_table_setup(spark, root)


def raw_text_load(spark: SparkSession, root: str) -> DataFrame:
    """All sources written as delimited text, declared as tables over the files, and checked as loaded."""
    sources = dict(zip(SOURCES, _src(spark, root, *SOURCES)))
    return setup.raw_text_load(spark, sources, output_path(spark, "raw_text", root))


def crime_sampled_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """2% keyed complaint sample written partitioned by category and borough, read back."""
    crime, = _src(spark, root, "crime")
    return setup.crime_sampled_partitioned(spark, crime, f"crime_sample_{source_id(root)}",
                                           output_path(spark, "crime_sample", root))


def crime_partition_listing(spark: SparkSession, root: str) -> DataFrame:
    """Partitions of the sampled complaint copy with their row counts."""
    return setup.partition_row_counts(crime_sampled_partitioned(spark, root))


def crime_partitioned_full(spark: SparkSession, root: str) -> DataFrame:
    """Every complaint written partitioned by category and borough, read back."""
    crime, = _src(spark, root, "crime")
    return setup.write_crime_partitioned(spark, crime, f"crime_partitioned_{source_id(root)}",
                                         output_path(spark, "crime_partitioned", root))


def crime_probe_ci(spark: SparkSession, root: str) -> DataFrame:
    """Complaints in the Bronx classed as misdemeanors, matched without regard to case."""
    return setup.crime_probe_ci(*_src(spark, root, "crime"))


def jobs_agency_match(spark: SparkSession, root: str) -> DataFrame:
    """Job postings whose agency name contains HOUSING."""
    return setup.jobs_agency_match(*_src(spark, root, "jobs"))


def dated_evictions(spark: SparkSession, root: str) -> DataFrame:
    """Up to 100 evictions that carry an execution date."""
    return setup.dated_evictions(*_src(spark, root, "evictions"))


# Encoding, splits and training statistics -----------------------------------

def abt_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """The base table one-hot encoded, written as headed CSV and read back."""
    encoded = features.one_hot(abt_panel(spark, root))
    return features.save_encoded_csv(spark, encoded, output_path(spark, "abt_one_hot_csv", root))


def _key_split_columns(df: DataFrame) -> DataFrame:
    return df.select(*split.KEY_COLUMNS, "borough", "split")


def abt_stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 split with exact borough quotas, saved partitioned by side and reloaded."""
    rows = _key_split_columns(split.stratified_split(abt_panel_keyed(spark, root)))
    path = output_path(spark, "abt_split", root)
    split.save_split(rows, path)
    return split.load_split(spark, path, rows.columns)


def abt_grouped_split(spark: SparkSession, root: str) -> DataFrame:
    """About 80/20 split by tract, so no tract is on both sides."""
    return _key_split_columns(split.grouped_split(abt_panel_keyed(spark, root)))


def abt_cv_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five keyed-hash folds over the training rows of the stratified split."""
    rows = split.stratified_split(abt_panel_keyed(spark, root))
    train = rows.where(F.col("split") == "train")
    return split.assign_folds(train).select(*split.KEY_COLUMNS, "fold")


def abt_variance_report(spark: SparkSession, root: str) -> DataFrame:
    """Population variance of every encoded feature, flagged against 0.025."""
    encoded = features.one_hot(abt_panel(spark, root))
    return features.variance_report(encoded, features.feature_columns(encoded.columns))


def _prepared(spark: SparkSession, root: str, grouped: bool = False) -> prepare.Prepared:
    return prepare.prepare(abt_panel_keyed(spark, root), grouped=grouped)


def train_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact median of each model feature over training rows."""
    p = _prepared(spark, root)
    return features.median_report(p.train(), p.features)


def train_medians_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of each model feature over training rows."""
    p = _prepared(spark, root)
    return features.median_report(p.train(), p.features, approximate=True)


def train_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and population std of each median-filled feature over training rows."""
    p = _prepared(spark, root)
    return features.scaling_report(p.train(), p.features)


def model_input_table(spark: SparkSession, root: str) -> DataFrame:
    """Key, split, label and the imputed, standardised features fitted on training rows."""
    p = _prepared(spark, root)
    return features.model_input(p.rows, p.features, split.KEY_COLUMNS)


# Regression models ------------------------------------------------------------

def ols_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares predictions of child poverty for every base-table row."""
    return modeling.linear_predictions(_prepared(spark, root), 0.0)


def ols_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE and R^2 of the least-squares model on training and test rows."""
    return evaluation.regression_metrics(ols_predictions(spark, root))


def lasso_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (alpha 0.1) predictions of child poverty for every base-table row."""
    return modeling.linear_predictions(_prepared(spark, root), modeling.DEFAULT_ALPHA)


def lasso_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Lasso (alpha 0.1) weight per feature plus the intercept."""
    return modeling.lasso_coefficients(_prepared(spark, root))


def lasso_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold Lasso penalty search; the best is refitted, and saved beside its train and test scores."""
    p = _prepared(spark, root)
    search = modeling.lasso_grid_search(p, output_path(spark, "models/lasso_grid", root))
    scores = modeling.split_scores(search.model, p, search.alpha)
    scores.write.mode("overwrite").parquet(output_path(spark, "models/lasso_grid_scores", root))
    return search.results


def child_poverty_lasso_model(spark: SparkSession, root: str) -> DataFrame:
    """Raw tables to a tuned, saved and reloaded Lasso; train and test scores."""
    p = _prepared(spark, root)
    split.save_split(p.rows.select(*split.KEY_COLUMNS, "split"),
                     output_path(spark, "models/child_poverty_lasso_split", root))
    search = modeling.lasso_grid_search(p, output_path(spark, "models/child_poverty_lasso", root))
    return modeling.split_scores(search.model, p, search.alpha)


def lasso_grouped_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The tuned Lasso scored on a tract-grouped split (no tract on both sides)."""
    p = _prepared(spark, root, grouped=True)
    search = modeling.lasso_grid_search(p, output_path(spark, "models/lasso_grouped", root))
    return modeling.split_scores(search.model, p, search.alpha)


def _priority_model(spark: SparkSession, root: str) -> tuple:
    census, *others = _src(spark, root, *_ABT_SOURCES)
    facts = cut_lineage(base_table.borough_year_facts(*others))  # read the records once
    p = prepare.prepare(base_table.panel_from_facts(census, facts))
    search = modeling.lasso_grid_search(p, output_path(spark, "models/tract_priority", root))
    return census, facts, p.encoding, search.model


def _priority(spark: SparkSession, root: str) -> DataFrame:
    census, facts, encoding, model = _priority_model(spark, root)
    return ranking.tract_priority_ranking(census, ranking.tract_predictions(census, facts, encoding, model))


def tract_priority_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every census tract ranked by the child poverty that the tuned Lasso predicts, labelled or not."""
    return _priority(spark, root)


def tract_priority_shortlist(spark: SparkSession, root: str) -> DataFrame:
    """The 25 tracts with the highest predicted child poverty."""
    return ranking.most_needed(_priority(spark, root))


def tract_priority_reasons(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature raises or lowers a tract's predicted child poverty in the priority ranking."""
    census, facts, encoding, model = _priority_model(spark, root)
    return ranking.tract_priority_reasons(ranking.feature_rows(census, facts, encoding), model)


def prediction_bias_audit(spark: SparkSession, root: str) -> DataFrame:
    """Error of the predicted child poverty by borough and largest population group, in tracts new to the model."""
    p = _prepared(spark, root, grouped=True)
    alpha = modeling.best_penalty(modeling.penalty_trials(p))
    return bias.prediction_bias_audit(*_src(spark, root, "census"), bias.unseen_predictions(p, alpha))


def base_table_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The panel, tract and borough versions of the base table by how well a tuned Lasso predicts unseen tracts."""
    panel = cut_lineage(abt_panel_keyed(spark, root))
    versions = {"panel": panel, "tract": abt_by_tract(spark, root), "borough": abt_by_borough(spark, root)}
    return comparison.base_table_comparison(versions, cut_lineage(comparison.tract_sides(panel)))


def lasso_fold_scores(spark: SparkSession, root: str) -> DataFrame:
    """Rows and RMSE of every Lasso penalty on every single fold."""
    return modeling.lasso_fold_scores(_prepared(spark, root))


# Streaming counts -------------------------------------------------------------

def _stream(spark: SparkSession, root: str, name: str, counts: DataFrame, schema: str, *sources: str) -> DataFrame:
    base = streaming.state_folder(spark, output_path(spark, f"streams/{name}", root), [_pattern(root, s) for s in sources])
    streaming.run_counts(counts, f"{base}/counts", f"{base}/checkpoint")
    return streaming.current_counts(spark, f"{base}/counts", schema)


def _pattern(root: str, source: str) -> str:
    # A pattern may match a single file as well as a folder of part files.
    return f"{root}/[{source[0]}]{source[1:]}.parquet"


def _source_stream(spark: SparkSession, root: str, source: str) -> DataFrame:
    return streaming.read_stream(spark, _pattern(root, source), SOURCES[source])


def complaints_by_borough_year_type_stream(spark: SparkSession, root: str) -> DataFrame:
    """Complaint counts per borough, relative year and category, kept current from a stream."""
    counts = aggregates.complaints_by_borough_year_type(_source_stream(spark, root, "crime"))
    return _stream(spark, root, "complaints_by_borough_year_type", counts,
                   "borough string, relative_data_year int, complaint_type string, "
                   "annual_complaint_counts bigint", "crime")


def evictions_by_borough_year_stream(spark: SparkSession, root: str) -> DataFrame:
    """Eviction counts per borough and relative year, kept current from a stream."""
    counts = aggregates.evictions_by_borough_year(_source_stream(spark, root, "evictions"))
    return _stream(spark, root, "evictions_by_borough_year", counts,
                   "borough string, relative_data_year int, annual_evictions_x_borough bigint", "evictions")


def complaints_by_tract_label_stream(spark: SparkSession, root: str) -> DataFrame:
    """Complaint counts per tract and year-category label, kept current from a stream."""
    blocks, = _src(spark, root, "census_block")
    counts = streaming.tract_label_counts(_source_stream(spark, root, "crime"), blocks)
    return _stream(spark, root, "complaints_by_tract_label", counts,
                   "census_tract string, year string, annual_complaints_x_census_tract bigint",
                   "crime", "census_block")


# Tree ensembles ---------------------------------------------------------------

def _forests(spark: SparkSession, root: str, p: prepare.Prepared) -> DataFrame:
    return modeling.forest_random_search(p, output_path(spark, "searches/forest", root))


def _boostings(spark: SparkSession, root: str, p: prepare.Prepared) -> DataFrame:
    return modeling.boosting_random_search(p, output_path(spark, "searches/boosting", root))


def forest_random_search(spark: SparkSession, root: str) -> DataFrame:
    """Random forest tuned by 10 sampled settings and five-fold R^2; the best one's scores on both splits."""
    p = _prepared(spark, root)
    found = _forests(spark, root, p)
    return modeling.with_best_scores(found, modeling.forest_scores(p, found))


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The 35 most important features of the tuned forest."""
    p = _prepared(spark, root)
    return modeling.feature_importance(modeling.tuned_forest(p, _forests(spark, root, p)), p.features)


def boosting_random_search(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees tuned over depth, rate and loss by 10 settings and three-fold R^2; the best one's scores."""
    p = _prepared(spark, root)
    found = _boostings(spark, root, p)
    best = modeling.best_settings(found, trees.BOOSTING_SPACE)
    return modeling.with_best_scores(found, modeling.boosting_scores(p, {"best": best}))


def tree_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The tuned forest, plain boosted trees and tuned boosted trees scored on training and test rows."""
    p = _prepared(spark, root)
    return modeling.tree_model_scores(p, _forests(spark, root, p), _boostings(spark, root, p))


def huber_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of 100 Huber-loss boosted trees for every base-table row."""
    return modeling.huber_boosting_predictions(_prepared(spark, root))


def boosted_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weight blend of five boosted models, scored on training and test rows."""
    return modeling.boosted_ensemble(_prepared(spark, root))


# Neural networks --------------------------------------------------------------

def mlp_full_batch(spark: SparkSession, root: str) -> DataFrame:
    """ReLU network (10, 7, 5) trained by 300 full-batch Adam steps; scores per split."""
    return modeling.mlp_full_batch(_prepared(spark, root))


def mlp_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Mini-batch network grid over layers, activation and L2 penalty, five folds, RMSE."""
    return modeling.mlp_grid_search(_prepared(spark, root))


def child_poverty_network_model(spark: SparkSession, root: str) -> DataFrame:
    """The best network of the grid refitted, saved and reloaded; its settings and scores per split."""
    return modeling.child_poverty_network_model(
        _prepared(spark, root), output_path(spark, "models/network", root), output_path(spark, "models/network_folds", root))


def lasso_bayes_search(spark: SparkSession, root: str) -> DataFrame:
    """Lasso penalty and iteration cap tuned by 50 model-guided five-fold trials; best saved."""
    p = _prepared(spark, root)
    return modeling.lasso_bayes_search(p, output_path(spark, "models/lasso_bayes", root)).results
