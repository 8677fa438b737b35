"""Tests for the casting graph walks: scores against a pure Python reference, and shuffle cost."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelhouse.ml.casting import suggest_actors
from tests.shuffles import record_shuffled_rows
from tests.support import assert_rows, table


def make_film_tables(spark, films):
    """Build credits and movies DataFrames from synthetic (directors, actors, countries) tuples."""
    credits, movies = [], []
    for film_id, (directors, actors, countries) in enumerate(films):
        crew = [{"id": director, "job": "Director"} for director in directors]
        cast = [{"id": actor} for actor in actors]
        credits.append({"id": film_id, "crew_members": crew, "cast_members": cast})
        movies.append(
            {
                "id": film_id,
                "production_countries": [{"iso_3166_1": c} for c in countries],
            }
        )
    return table(spark, "raw_credits", *credits), table(spark, "raw_movies", *movies)


def compute_reference_suggestions(films, num_suggestions, width):
    def get_top_entries(scores):
        return sorted(scores.items(), key=lambda item: (-np.float32(item[1]), item[0]))[
            :width
        ]

    film_counts = Counter(actor for _, actors, _ in films for actor in actors)
    costar_weights, country_role_counts, scores = (
        defaultdict(Counter) for _ in range(3)
    )
    excluded_actors = defaultdict(set)
    for _, actors, countries in films:
        for lead, _ in get_top_entries({actor: film_counts[actor] for actor in actors}):
            for actor in set(actors) - {lead}:
                costar_weights[actor][lead] += 1 / len(actors) / film_counts[actor]
        for country in countries:
            country_role_counts[country].update(actors)
    for directors, actors, countries in films:
        costar_scores = Counter()
        for costar, score in (
            item for actor in actors for item in get_top_entries(costar_weights[actor])
        ):
            if costar not in actors:
                costar_scores[costar] += score / len(actors)
        film_vector = Counter(dict(get_top_entries(costar_scores)))
        for country in countries:
            for actor, role_count in get_top_entries(country_role_counts[country]):
                film_vector[actor] += (
                    3
                    * role_count
                    / country_role_counts[country].total()
                    / len(countries)
                )
        for director in directors:
            scores[director].update(film_vector)
            excluded_actors[director].update({director, *actors})
    for director, actor_scores in scores.items():
        candidates = sorted(
            (
                -round(actor_scores[actor], 12),
                0 if actor_scores[actor] else -film_counts[actor],
                actor,
            )
            for actor in film_counts.keys() - excluded_actors[director]
        )
        for rank, (score, _, actor) in enumerate(candidates[:num_suggestions], 1):
            yield director, rank, actor, float(-score)


@pytest.mark.parametrize(("session", "width"), [("spark", 1), ("strained_spark", 5)])
def test_suggestion_scores_match_reference_implementation(request, session, width):
    rng = random.Random(1)
    films = [
        (
            {rng.randrange(20), rng.choice([0, 19])},
            {
                *rng.sample(range(60), rng.choice([0, 1, 3, 5, 14])),
                *[7] * (film_id % 2),
            },
            rng.sample(["BR", "IN", "US"], rng.randrange(3)),
        )
        for film_id in range(40)
    ]
    suggestions_df = suggest_actors(
        *make_film_tables(request.getfixturevalue(session), films), 3, width
    )
    assert_rows(suggestions_df, compute_reference_suggestions(films, 3, width))


def test_shuffled_rows_per_role_stay_below_half_the_vector_width(spark, monkeypatch):
    rng, width = random.Random(2), 32
    films = [
        ([-1 - film_id // 4], rng.sample(range(1200), 10), ["BR"])
        for film_id in range(600)
    ]
    shuffled_row_counts = record_shuffled_rows(monkeypatch)
    suggestions_df = suggest_actors(*make_film_tables(spark, films), 10, width)
    assert_rows(suggestions_df, compute_reference_suggestions(films, 10, width))
    assert 0 < sum(shuffled_row_counts) < 600 * 10 * width / 2
