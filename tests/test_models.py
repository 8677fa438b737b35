"""Tests that the ML models beat simple baselines on held-out data and handle edge-case rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelhouse.analytics import network, studios
from reelhouse.analytics.films import (
    get_films_with_release_date,
    get_film_directors,
    roles,
    get_unique_films,
)
from reelhouse.ml import acclaim, box_office, casting, genres, popularity, segments
from reelhouse.ml.features import TRAINING_CUTOFF_DATE
from reelhouse.sources.tables import SourceTables
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
    write_tables,
)

MODELS = (
    box_office.revenue_forecast,
    acclaim.acclaim_forecast,
    genres.genre_suggestion,
    popularity.popularity_forecast,
    segments.movie_segments,
    casting.casting_suggestions,
    studios.studio_communities,
    network.costar_components,
    network.costar_distance,
    network.actor_influence,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> SourceTables:
    return SourceTables(spark, sample_dir)


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def mean_absolute_log_error(actual, predicted) -> float:
    return np.abs(np.log(actual.astype(float)) - np.log(predicted)).mean()


@pytest.mark.parametrize("model", MODELS, ids=lambda model: model.__name__)
def test_empty_input_returns_empty_output(spark, empty_dir, model):
    assert model(spark, empty_dir).isEmpty()


def test_revenue_forecast_beats_mean_baseline(spark, sample):
    labeled_df = get_films_with_release_date(sample.read("raw_movies")).where(
        "budget > 0 AND revenue > 0"
    )
    train_df = labeled_df.where(F.col("release_date") < TRAINING_CUTOFF_DATE)
    (mean_log,) = train_df.agg(F.avg(F.log("revenue"))).first()
    scored_pdf = as_pandas(
        box_office.revenue_forecast(spark, sample.folder).where("revenue > 0")
    )
    baseline_error = mean_absolute_log_error(scored_pdf.revenue, math.exp(mean_log))
    assert (
        mean_absolute_log_error(scored_pdf.revenue, scored_pdf.predicted_revenue)
        < 0.8 * baseline_error
    )


def test_acclaim_forecast_auc_exceeds_threshold(spark, sample):
    scored_pdf = as_pandas(acclaim.acclaim_forecast(spark, sample.folder))
    positives, negatives = (
        scored_pdf.probability[scored_pdf.highly_rated == label].values
        for label in (True, False)
    )
    assert (positives[:, None] > negatives[None, :]).mean() > 0.7


def test_acclaim_forecast_has_no_target_leakage(sample):
    films_df = get_films_with_release_date(sample.read("raw_movies"))
    credits_df = sample.read("raw_credits")
    is_holdout = F.col("release_date") >= TRAINING_CUTOFF_DATE
    flipped_rating = F.when(is_holdout, 10 - F.col("vote_average")).otherwise(
        F.col("vote_average")
    )
    original_df, perturbed_df = (
        acclaim.acclaim_probabilities(df, credits_df, TRAINING_CUTOFF_DATE).drop(
            "highly_rated"
        )
        for df in (films_df, films_df.withColumn("vote_average", flipped_rating))
    )
    assert_rows(perturbed_df, collect_sorted_rows(original_df))


def test_genre_suggestions_ignore_case_and_beat_majority_baseline(sample):
    films_df = get_unique_films(sample.read("raw_movies"))
    genres_df = sample.read("raw_genres")
    suggestions_df = genres.suggest_genres(films_df, genres_df, TRAINING_CUTOFF_DATE)
    uppercase_df = films_df.withColumn("overview", F.upper("overview"))
    assert_rows(
        genres.suggest_genres(uppercase_df, genres_df, TRAINING_CUTOFF_DATE),
        collect_sorted_rows(suggestions_df),
    )

    labeled_df = suggestions_df.where("has_genre").join(films_df, "movie_id")
    predictions = collect_sorted_rows(
        labeled_df.select("suggested_genre_id", "genre_ids")
    )
    baseline_hits = Counter(
        genre for _, labels in predictions for genre in set(labels)
    ).most_common(1)[0][1]
    assert sum(
        genre in labels for genre, labels in predictions
    ) > baseline_hits + 0.3 * len(predictions)


def test_popularity_forecast_beats_naive_baseline_without_lookahead(sample):
    cutoff_date = popularity.LAST_TRAINING_DAY
    entries_df = sample.hot_lists()
    forecasts_df = popularity.forecast_next_day(entries_df, cutoff_date)
    scored_pdf = as_pandas(forecasts_df.dropna())
    baseline_error = mean_absolute_log_error(
        scored_pdf.next_popularity, scored_pdf.popularity
    )
    assert (
        mean_absolute_log_error(
            scored_pdf.next_popularity, scored_pdf.predicted_popularity
        )
        < 0.97 * baseline_error
    )

    in_training_period = F.col("snapshot_date") <= cutoff_date
    without_future_df = popularity.forecast_next_day(
        entries_df.where(in_training_period), cutoff_date
    )
    with_future_df = forecasts_df.where(in_training_period)
    assert_rows(
        without_future_df.drop("next_popularity"),
        collect_sorted_rows(with_future_df.drop("next_popularity")),
    )


def test_segments_have_low_inertia_and_assign_films_to_nearest_centroid(sample):
    films_df = get_unique_films(sample.read("raw_movies"))
    segments_pdf = as_pandas(
        segments.segment_films(films_df).join(films_df, "movie_id")
    )
    amounts = segments_pdf[["budget", "revenue", "vote_count"]].astype(float)
    features = np.column_stack([np.log(amounts), segments_pdf.vote_average])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(segments_pdf.segment_id).mean()
    squared_distances = ((features[:, None] - centroids.values[None]) ** 2).sum(axis=2)
    assignments = centroids.index.get_indexer(segments_pdf.segment_id)
    assert (
        squared_distances[np.arange(len(assignments)), assignments].sum()
        < 0.4 * (features**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments).mean() > 0.97
    ids_by_segment = segments_pdf.groupby("segment_id").movie_id
    assert ids_by_segment.transform("min").equals(segments_pdf.segment_id)
    assert ids_by_segment.transform("size").equals(segments_pdf.segment_size)


def test_identical_films_form_one_segment(spark):
    film = {"budget": 3, "revenue": 7, "vote_count": 100, "vote_average": 0.1}
    movies_df = table(spark, "raw_movies", *({**film, "id": n} for n in (4, 5, 6)))
    assert_rows(
        segments.segment_films(get_unique_films(movies_df)),
        [(n, 4, 3) for n in (4, 5, 6)],
    )


def test_predictions_are_finite_on_edge_case_rows(strained_spark, odd_dir):
    prediction_columns = {
        box_office.revenue_forecast: "predicted_revenue",
        popularity.popularity_forecast: "predicted_popularity",
        acclaim.acclaim_forecast: "probability",
    }
    for model, column in prediction_columns.items():
        values = as_pandas(model(strained_spark, odd_dir))[column]
        assert len(values) and np.isfinite(values).all() and (values > 0).all()
    suggested_ids = as_pandas(
        genres.genre_suggestion(strained_spark, odd_dir)
    ).suggested_genre_id
    assert len(suggested_ids) and suggested_ids.notna().all()


def test_models_return_one_row_per_film_without_training_data(spark, tmp_path):
    film = {"id": 1, "release_date": "2020-01-01", "budget": 5, "overview": "?!"}
    entry = {"id": 1, "popularity": 3.0, "snapshot_date": date(2026, 7, 1)}
    movies = [{**film, "vote_count": 101, "vote_average": 8.0}]
    data_dir = write_tables(tmp_path, raw_movies=movies, raw_popular=[entry])
    assert_rows(box_office.revenue_forecast(spark, data_dir), [(1, None, None)])
    assert_rows(genres.genre_suggestion(spark, data_dir), [(1, False, None)])
    assert_rows(acclaim.acclaim_forecast(spark, data_dir), [(1, True, 0.5)])
    naive_forecast = [(1, date(2026, 7, 1), 3.0, None, 3.0)]
    assert_rows(popularity.popularity_forecast(spark, data_dir), naive_forecast)


def get_collaborators(credits_df) -> dict[int, set[int]]:
    collaborators = defaultdict(set)
    pairs_df = (
        get_film_directors(credits_df)
        .join(roles(credits_df), "movie_id", "left")
        .drop("movie_id")
    )
    for director, actor in collect_sorted_rows(pairs_df):
        collaborators[director] |= {actor} - {None}
    return collaborators


def compute_country_baseline(credits_df, movies_df) -> list[tuple]:
    """Recommend ten new actors per director, ranked by how many same-country directors cast them."""
    collaborators = get_collaborators(credits_df)
    primary_country = F.get("production_countries.iso_3166_1", 0)
    country_by_film = dict(
        collect_sorted_rows(movies_df.groupBy("id").agg(F.min(primary_country)))
    )
    film_directors = collect_sorted_rows(get_film_directors(credits_df))
    film_counts = Counter(
        (director, country_by_film.get(film)) for film, director in film_directors
    )
    country_by_director = {}
    for _, country, director in sorted(
        (-n, c, d) for (d, c), n in film_counts.items() if c is not None
    ):
        country_by_director.setdefault(director, country)

    def rank_actors(directors) -> list[int]:
        director_counts = Counter(
            actor for director in directors for actor in collaborators[director]
        )
        return sorted(
            director_counts, key=lambda actor: (-director_counts[actor], actor)
        )

    recommendations = []
    for director, known_actors in collaborators.items():
        country_ranking = rank_actors(
            d
            for d in country_by_director
            if country_by_director[d] == country_by_director.get(director)
        )
        candidates = [
            a
            for a in dict.fromkeys(country_ranking + rank_actors(collaborators))
            if a not in {director, *known_actors}
        ]
        recommendations += [(director, actor) for actor in candidates[:10]]
    assert recommendations
    return recommendations


def assert_full_lists_of_new_actors(credits_df, movies_df, count):
    collaborators = get_collaborators(credits_df)
    actors = {actor for _, actor in collect_sorted_rows(roles(credits_df))}
    suggestions_by_director = defaultdict(list)
    for row in (
        casting.suggest_actors(credits_df, movies_df, count)
        .orderBy("suggestion_rank")
        .collect()
    ):
        suggestions_by_director[row.director_id].append(row)
    assert collaborators
    for director, known_actors in collaborators.items():
        rows, candidates = suggestions_by_director[director], actors - known_actors - {
            director
        }
        assert (
            len({row.actor_id for row in rows} & candidates)
            == len(rows)
            == min(count, len(candidates))
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_casting_suggestions_are_new_and_complete_on_edge_case_rows(
    strained_spark, odd_dir
):
    tables = SourceTables(strained_spark, odd_dir)
    # Exclude the film that credits everyone so directors still have candidate actors.
    credits_df = tables.read("raw_credits").where("id % 3 = 1")
    movies_df = tables.read("raw_movies")
    assert_full_lists_of_new_actors(credits_df, movies_df, count=4)


def test_casting_avoids_director_actor_join_explosion_on_large_films(
    spark, monkeypatch
):
    crew = [{"id": -n, "job": "Director"} for n in range(1, 101)]
    casts = [range(start, start + 3000) for start in (0, 1000, 2000)]
    large_films = [
        {"id": film, "crew_members": crew, "cast_members": [{"id": n} for n in cast]}
        for film, cast in enumerate(casts)
    ]
    small_films = [
        {"id": 9 + n, "cast_members": [{"id": 9000 + n % 20}]} for n in range(80)
    ]
    join_row_counts = []
    original_join = casting.fan_out_join

    def join_and_record_count(*args):
        join_row_counts.append((joined_df := original_join(*args)).count())
        return joined_df

    monkeypatch.setattr(casting, "fan_out_join", join_and_record_count)
    credits_df = table(spark, "raw_credits", *large_films, *small_films)
    assert_full_lists_of_new_actors(credits_df, table(spark, "raw_movies"), count=4)
    assert sum(join_row_counts) < 3 * 100 * 3000 / 10


def test_same_country_directors_get_suggestions_from_own_costar_networks(spark):
    films = [([1], [10, 11]), ([], [10, 11, 12]), ([2], [20, 21]), ([], [20, 21, 22])]
    credits = [
        {
            "id": film,
            "crew_members": [
                {"id": director, "job": "Director"} for director in directors
            ],
            "cast_members": [{"id": actor} for actor in actors],
        }
        for film, (directors, actors) in enumerate(films)
    ]
    credits += [{"id": n, "cast_members": [{"id": 100 + n}]} for n in range(4, 40)]
    countries = [{"iso_3166_1": None}, {"iso_3166_1": "BR"}]
    movies = ({"id": film["id"], "production_countries": countries} for film in credits)
    inputs = table(spark, "raw_credits", *credits), table(spark, "raw_movies", *movies)
    suggestions_df = (
        casting.suggest_actors(*inputs, count=2).where("score > 0").drop("score")
    )
    assert_rows(suggestions_df, [(1, 1, 12), (1, 2, 20), (2, 1, 22), (2, 2, 10)])


def test_small_word_lift_table_is_joined_without_shuffle(strained_spark, monkeypatch):
    words_df = strained_spark.range(50).selectExpr(
        "id AS movie_id", "string(id % 5) AS word"
    )
    lifts_df = strained_spark.range(3).selectExpr(
        "string(id) AS word", "id / 2 AS lift"
    )
    broadcast_join_df = genres.with_word_lifts(words_df, lifts_df)
    assert "hashpartitioning" not in get_physical_plan(broadcast_join_df)
    monkeypatch.setattr(genres, "MAX_BROADCAST_LIFTS", 5)
    assert_rows(
        genres.with_word_lifts(words_df, lifts_df),
        collect_sorted_rows(broadcast_join_df),
    )


def test_casting_suggestions_beat_popularity_and_country_baselines(sample):
    credits_df = sample.read("raw_credits")
    is_holdout = F.pmod(F.hash("id"), F.lit(4)) == 0
    train = get_collaborators(credits_df.where(~is_holdout))
    holdout = get_collaborators(credits_df.where(is_holdout))
    suggestions_df = casting.suggest_actors(
        credits_df.where(~is_holdout), sample.read("raw_movies")
    )
    pairs = collect_sorted_rows(suggestions_df.select("director_id", "actor_id"))
    hits = sum(actor in holdout[director] for director, actor in pairs)
    director_counts = Counter(actor for cast in train.values() for actor in cast)
    ranked_actors = sorted(
        director_counts, key=lambda actor: (-director_counts[actor], actor)
    )
    popularity_hits = sum(
        len(
            holdout[director]
            & set([actor for actor in ranked_actors if actor not in known_actors][:10])
        )
        for director, known_actors in train.items()
    )
    assert hits > 1.3 * popularity_hits
    country_baseline = compute_country_baseline(
        credits_df.where(~is_holdout), sample.read("raw_movies")
    )
    assert hits > sum(
        actor in holdout[director] for director, actor in country_baseline
    )


def test_studio_community_counts_each_film_once(spark):
    companies_per_film = [[1, 2], [2, 1, 3], [3, 1, None, 1], [7, 8], [8, 7], [9], []]
    film = {"budget": 10, "revenue": 30, "vote_count": 100, "vote_average": 6.0}
    movies = [
        {
            **film,
            "id": n,
            "production_companies": [
                {"id": c, "name": f"No. {c}"} for c in company_ids
            ],
        }
        for n, company_ids in enumerate(companies_per_film)
    ]
    communities_df = studios.studio_families(table(spark, "raw_movies", *movies))
    first = (1, 3, 3, 90)
    second = (7, 2, 2, 60)
    singleton = (9, 1, 1, 30)
    members = [
        (1, 3, first),
        (2, 2, first),
        (3, 2, first),
        (7, 2, second),
        (8, 2, second),
    ]
    assert_rows(
        communities_df,
        [
            (c, f"No. {c}", n, *community, 2.0, 6.0)
            for c, n, community in [*members, (9, 1, singleton)]
        ],
    )


def test_network_reports_match_expected_values_on_small_graph(spark):
    casts = [
        (10, [1, 2, 2]),
        (11, [2, 3]),
        (11, [4, None]),
        (9, [2, 3]),
        (12, [7]),
        (None, [1, 7]),
    ]
    rows = [
        {"id": film, "cast_members": [{"id": a} for a in actors]}
        for film, actors in casts
    ]
    credits_df = table(spark, "raw_credits", *rows)
    assert_rows(
        network.find_actor_components(credits_df),
        [*((a, 1, 4, 3) for a in (1, 2, 3, 4)), (7, 7, 1, 1)],
    )
    expected_distances = [
        (2, 0, None),
        (1, 1, 10),
        (3, 1, 9),
        (4, 1, 11),
        (7, None, None),
    ]
    assert_rows(network.compute_degrees_of_separation(credits_df), expected_distances)
    assert network.compute_actor_pagerank(credits_df).agg(F.sum("influence")).first()[
        0
    ] == pytest.approx(1)
