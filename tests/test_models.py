"""Tests that compare model estimates with exact results and held-out ground truth."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from quayside.analytics import suppliers
from quayside.models import (
    classification,
    clustering,
    forecasting,
    imputation,
    queries,
    recommendation,
    sampling,
)
from quayside.models.balancing import balance_trade_matrix
from quayside.schemas import COUNTRIES, FIGURE_COLUMNS
from quayside.sources.tables import load_silver, load_table
from tests.builders import (
    MONDAY,
    collect_multiset,
    make_fact,
    make_df,
    collect_tuples,
    make_raw_df,
    make_silver_df,
)

SUNDAY = MONDAY - timedelta(days=1)
ESTIMATES = [
    queries.approx_distinct_commodities,
    queries.approx_value_percentiles,
    queries.sampled_country_totals,
    queries.stratified_sample,
    queries.forecast_next_year,
    queries.impute_missing_values,
    queries.classify_commodities,
    queries.cluster_commodity_trends,
    queries.similar_commodities,
    queries.recommend_suppliers,
]


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module", params=["large_tables", "odd_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def silver(spark, tables):
    return to_pandas(load_silver(spark, tables))


def normalised_profiles(silver, feature):
    totals = silver.groupby(["commodity", feature]).foodvalue.sum().round(2)
    pivoted = totals[totals > 0].unstack(fill_value=0)
    return pivoted.div(np.linalg.norm(pivoted, axis=1), axis=0)


@pytest.mark.parametrize("query", ESTIMATES)
def test_empty_input_returns_no_estimates(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


def test_approx_distinct_counts_are_within_tolerance(spark, tables, silver):
    result_pdf = to_pandas(
        queries.approx_distinct_commodities(spark, tables)
    ).sort_values(["country", "yearnum"])
    non_null_pdf = silver.dropna(subset="commodity").sort_values("yearnum")
    groups = non_null_pdf.assign(
        new=~non_null_pdf.duplicated(["country", "commodity"])
    ).groupby(["country", "yearnum"])
    exact = np.column_stack(
        [groups.commodity.nunique(), groups.new.sum().groupby("country").cumsum()]
    )
    error = np.abs(
        result_pdf[["year_commodities", "commodities_to_date"]].to_numpy() - exact
    )
    assert (error <= np.maximum(2, 0.05 * exact)).all()


def test_approx_percentiles_are_within_rank_tolerance(spark, tables, silver):
    groups = (
        silver.fillna({"category": "none"}).groupby(["yearnum", "category"]).foodvalue
    )
    results = queries.approx_value_percentiles(spark, tables).fillna("none").collect()
    assert len(results) == groups.ngroups
    for year, category, row_count, *estimates in results:
        values = groups.get_group((year, category)).to_numpy()
        assert row_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = (values < estimate).sum() + 1
            max_rank = (values <= estimate).sum()
            tolerance = 0.001 * row_count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * row_count <= max_rank + tolerance


def test_weighted_sample_estimates_country_totals(spark, tables, silver):
    estimated = (
        to_pandas(queries.sampled_country_totals(spark, tables))
        .set_index("country")
        .estimated_total
    )
    exact = silver.foodvalue.groupby(silver.country).sum()
    abs_totals = silver.foodvalue.abs().groupby(silver.country).sum()
    assert (
        exact.sub(estimated, fill_value=0).abs()
        <= 5 * np.sqrt(1000 * abs_totals) + 5000
    ).all()
    assert abs(estimated.sum() - exact.sum()) <= 4 * math.sqrt(1000 * abs_totals.sum())


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    rows = [make_fact(foodvalue=250)] * 4000 + [
        make_fact(foodvalue=value) for value in (0, "inf", -2000)
    ]
    sample_counts = collect_multiset(
        sampling.draw_value_sample(make_silver_df(spark, *rows), str(tmp_path)),
        "foodvalue",
        "weight",
    )
    assert sample_counts == {
        (250.0, 4.0): pytest.approx(1000, abs=120),
        (-2000.0, 1.0): 1,
    }


def test_stratified_sample_is_input_subset_with_expected_sizes_and_weights(
    spark, tables
):
    population = collect_multiset(
        load_silver(spark, tables), "record_id", *FIGURE_COLUMNS
    )
    stratum_sizes = collect_multiset(load_silver(spark, tables), "yearnum", "category")
    sample = queries.stratified_sample(spark, tables).collect()
    assert Counter(row[:7] for row in sample) <= population
    assert Counter(
        (row.yearnum, row.category, row.stratum_rows, row.weight) for row in sample
    ) == {
        (*stratum, size, size / min(size, 20)): min(size, 20)
        for stratum, size in stratum_sizes.items()
    }


def test_sampling_is_uniform_within_stratum(spark):
    rows = [
        make_fact(record_id, yearnum=year)
        for year in range(1000)
        for record_id in (1, 2, 3, 3)
    ]
    sample_counts = collect_multiset(
        sampling.stratified_sample(make_silver_df(spark, *rows), rows_per_stratum=1),
        "record_id",
    )
    assert sample_counts == pytest.approx({(1,): 250, (2,): 250, (3,): 500}, abs=60)


@pytest.mark.parametrize("bucket_rows", [32, 10])
def test_similar_commodities_approximate_exact_nearest_neighbours(
    spark, tables, silver, bucket_rows
):
    # Eight buckets of ten rows yield at most 72 candidates per commodity, under 2% of the commodities in the large dataset.
    result_df = clustering.similar_commodities(
        load_silver(spark, tables), bucket_rows=bucket_rows
    )
    profiles = normalised_profiles(silver, "country")
    cosine_similarities = profiles.to_numpy() @ profiles.to_numpy().T
    np.fill_diagonal(cosine_similarities, 0)
    result_pdf = to_pandas(result_df).sort_values(["commodity", "similarity_rank"])
    pair_indices = profiles.index.get_indexer(
        result_pdf.commodity
    ), profiles.index.get_indexer(result_pdf.other_commodity)
    np.testing.assert_allclose(
        result_pdf.similarity, cosine_similarities[pair_indices], rtol=0, atol=1e-9
    )
    assert result_pdf.groupby("commodity").similarity.is_monotonic_decreasing.all()
    assert (
        result_pdf.similarity.sum() >= 0.95 * np.sort(cosine_similarities)[:, -5:].sum()
    )


def test_clusters_are_compact_and_near_convergence(spark, tables, silver):
    profiles = normalised_profiles(silver, "yearnum")
    result_pdf = (
        to_pandas(queries.cluster_commodity_trends(spark, tables))
        .set_index("commodity")
        .sort_index()
    )
    assert result_pdf.index.equals(profiles.index)
    centroids = profiles.groupby(result_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(result_pdf)), centroids.index.get_indexer(result_pdf.cluster_id)
    ]
    np.testing.assert_allclose(result_pdf.distance, assigned_distances, atol=1e-6)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.9
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_trend_clustering_is_scale_invariant(spark):
    silver = make_silver_df(
        spark,
        make_fact(commodity="A"),
        make_fact(commodity="B", foodvalue=50),
        make_fact(commodity="C", foodvalue=0),
    )
    assert sorted(collect_tuples(clustering.cluster_commodity_trends(silver))) == [
        ("A", 0, 0.0),
        ("B", 0, 0.0),
    ]


def test_huge_finite_totals_do_not_overflow(spark):
    totals = {("Tea", "A"): 3e200, ("Tea", "B"): 4e200, ("Nuts", "A"): 4e200}
    silver = make_silver_df(
        spark,
        *(
            make_fact(commodity=commodity, country=country, foodvalue=value)
            for (commodity, country), value in totals.items()
        ),
    )
    concentration = dict(
        collect_tuples(suppliers.supplier_concentration(silver), "commodity", "hhi")
    )
    assert concentration == pytest.approx({"Tea": 25 / 49, "Nuts": 1})
    for similarity_fn in (suppliers.similar_suppliers, clustering.similar_commodities):
        assert [
            row.similarity for row in similarity_fn(silver).collect()
        ] == pytest.approx([0.6, 0.6])
    mixed_scale_df = silver.union(make_silver_df(spark, make_fact(commodity="Figs")))
    assert collect_multiset(
        clustering.cluster_commodity_trends(mixed_scale_df, starts=1), "cluster_id"
    ) == {(0,): 3}


def test_forecasts_outperform_last_year_baseline(spark, large_tables):
    result_pdf = to_pandas(queries.forecast_next_year(spark, large_tables))
    scored = np.log1p(
        result_pdf[result_pdf.actual_total > 0][
            ["last_total", "forecast", "actual_total"]
        ]
    )
    assert len(scored) > 5000
    assert math.dist(scored.forecast, scored.actual_total) < 0.9 * math.dist(
        scored.last_total, scored.actual_total
    )


def test_forecasts_are_finite_and_do_not_leak_future_data(spark):
    history = [
        make_fact(yearnum=year, foodvalue=year - 2000) for year in range(2015, 2024)
    ]
    history += [
        make_fact(country=str(value), yearnum=year, foodvalue=value)
        for value in ("inf", -1)
        for year in (2022, 2023)
    ]

    def run_forecast(*future_rows):
        return dict(
            collect_tuples(
                forecasting.forecast_next_year(
                    make_silver_df(spark, *history, *future_rows)
                ),
                "country",
                "forecast",
            )
        )

    baseline = run_forecast()
    assert baseline.keys() == {"NORTH", "INF"}
    assert all(0 <= value < math.inf for value in baseline.values())
    assert run_forecast(make_fact(yearnum=2024, foodvalue=1e6)) == pytest.approx(
        baseline
    )


def test_imputation_outperforms_median_baseline(spark, small_tables):
    scored = to_pandas(queries.impute_missing_values(spark, small_tables)).query(
        "actual_value >= 0"
    )
    actual = np.log1p(scored.actual_value)
    estimated = np.log1p(scored.estimated_value)
    assert len(scored) > 300
    assert (actual - estimated).abs().mean() < 0.3 * (
        actual - actual.median()
    ).abs().mean()


def test_imputation_uses_nearest_observations_and_excludes_held_out_values(spark):
    raw = make_raw_df(
        spark,
        make_fact(yearnum=2018, foodvalue=1),
        make_fact(yearnum=2020, foodvalue=7),
        make_fact(yearnum=2020, foodvalue="inf"),
        make_fact(2, yearnum=2019, foodvalue=500, reported_at=SUNDAY),
        make_fact(3, yearnum=2024, foodvalue="withheld", reported_at=SUNDAY),
        make_fact(4, country="OTHER", foodvalue="NaN", reported_at=None),
        make_fact(5, commodity=None, foodvalue=None),
        make_fact(6, yearnum="n/a", foodvalue=None),
    )
    assert sorted(
        collect_tuples(
            imputation.impute_missing_values(raw),
            "record_id",
            "actual_value",
            "estimated_value",
        )
    ) == [
        (2, 500.0, pytest.approx(3)),
        (3, None, pytest.approx(7)),
        (4, None, pytest.approx(3)),
        (5, None, pytest.approx(3)),
    ]


@pytest.mark.parametrize(
    ("size", "accuracy"), [("small_tables", 0.7), ("large_tables", 0.9)]
)
def test_new_commodity_classification_meets_accuracy_threshold(
    spark, request, size, accuracy
):
    scored = to_pandas(
        queries.classify_commodities(spark, request.getfixturevalue(size))
    ).dropna()
    assert (scored.known_category == scored.predicted_category).mean() >= accuracy


def test_classification_uses_only_name_and_is_case_insensitive(spark):
    train_rows = [
        make_fact(commodity="Green tea", yearnum=2000),
        make_fact(commodity="Nu\xdf, raw", category="Nuts", yearnum=2000),
    ]
    test_rows = [
        make_fact(commodity="NUSS"),
        make_fact(commodity="nu\xdf"),
        make_fact(commodity="Black TEA", category=None, yearnum=2000),
    ]
    assert set(
        collect_multiset(
            classification.classify_commodities(
                make_silver_df(spark, *train_rows, *test_rows)
            )
        )
    ) == {
        ("NUSS", "Drinks", "Nuts"),
        ("nu\xdf", "Drinks", "Nuts"),
        ("Black TEA", None, "Drinks"),
    }
    assert collect_multiset(
        classification.classify_commodities(make_silver_df(spark, *test_rows)),
        "predicted_category",
    ) == {(None,): 3}


def test_recommendations_outperform_popularity_baseline(spark, large_tables):
    active_countries = load_table(spark, large_tables, "countries").where(
        "successor IS NULL"
    )
    facts_pdf = to_pandas(
        load_silver(spark, large_tables)
        .join(active_countries, "country")
        .dropna(subset="commodity")
    )
    known_suppliers = (
        facts_pdf[facts_pdf.yearnum <= 2015].groupby("commodity").country.agg(set)
    )
    held_out_pairs = set(
        facts_pdf[facts_pdf.yearnum > 2015][["commodity", "country"]].itertuples(
            index=False, name=None
        )
    )
    popular_countries = [
        country
        for country, _ in Counter(known_suppliers.explode().sort_values()).most_common()
    ]
    baseline = {
        (commodity, country)
        for commodity, existing in known_suppliers.items()
        for country in [c for c in popular_countries if c not in existing][:5]
    }

    recommended_pairs = set(
        collect_tuples(
            queries.recommend_suppliers(spark, large_tables), "commodity", "country"
        )
    )

    assert len(recommended_pairs) == len(baseline)
    assert not any(
        country in known_suppliers[commodity]
        for commodity, country in recommended_pairs
    )
    assert len(recommended_pairs & held_out_pairs) > 1.2 * len(
        baseline & held_out_pairs
    )


def test_recommends_only_active_countries_that_are_not_existing_suppliers(spark):
    countries = make_df(
        spark, [("A",), ("B",), ("LATE",), ("OLD", None, "A")], COUNTRIES
    )
    rows = [
        make_fact(country=country, yearnum=2010)
        for country in ("A", "B", "OLD", "UNLISTED")
    ]
    silver = make_silver_df(
        spark,
        *rows,
        make_fact(commodity="Nuts", country="A", yearnum=2015),
        make_fact(country="LATE"),
    )
    assert collect_tuples(recommendation.recommend_suppliers(silver, countries)) == [
        ("Nuts", 1, "B")
    ]


def test_recommendations_handle_thousands_of_countries_without_shared_commodities(
    spark,
):
    names = [f"C{i:04}" for i in range(2500)]
    silver = make_silver_df(
        spark,
        *(make_fact(commodity=name, country=name, yearnum=2010) for name in names),
    )
    result_df = recommendation.recommend_suppliers(
        silver, make_df(spark, zip(names), COUNTRIES), k=2
    )
    assert sorted(collect_tuples(result_df, "commodity", "country")) == [
        (name, country)
        for name in names
        for country in [candidate for candidate in names[:3] if candidate != name][:2]
    ]


@pytest.mark.parametrize(("sweeps", "broadcast_factors"), [(1, 2), (6, 2), (2, 1)])
def test_balancing_matches_iterative_proportional_fitting_with_and_without_broadcast(
    spark, sweeps, broadcast_factors
):
    matrix, target = np.array([[1.0, 90.0], [3.0, 4.0]]), np.array(
        [[50.0, 2.0], [7.0, 30.0]]
    )
    facts = [
        make_fact(
            yearnum=year,
            commodity=str(row),
            country=str(column),
            foodvalue=float(value),
        )
        for year, cells in ((2020, matrix), (2021, target))
        for (row, column), value in np.ndenumerate(cells)
    ]
    for axis in (1, 0) * sweeps:
        matrix *= target.sum(axis, keepdims=True) / matrix.sum(axis, keepdims=True)
    balanced = balance_trade_matrix(
        make_silver_df(spark, *facts), sweeps, broadcast_factors
    ).orderBy("commodity", "country")
    assert [row.balanced_value for row in balanced.collect()] == pytest.approx(
        list(matrix.flat), rel=1e-12
    )
