"""Data dictionary for the catalog. A column name has the same meaning in every table."""

COLUMN_DESCRIPTIONS = {
    # Films
    "movie_id": "The source's id of the film.",
    "title": "The title in the language that the source was asked for.",
    "original_title": "The title in the film's own language.",
    "original_language": "The code of the language that the film was made in.",
    "release_date": "The day of first release. Above bronze, null unless it is a real day.",
    "budget": "Production cost in whole money units; 0 means unknown.",
    "revenue": "Box office in whole money units; 0 means unknown.",
    "profit": "Revenue minus budget.",
    "roi": "Return on investment: profit divided by budget.",
    "runtime": "Length in minutes; 0 means unknown.",
    "vote_average": "The mean rating of the voters, from 0 to 10.",
    "vote_count": "The number of people who rated the film.",
    "popularity": "The source's score of current interest.",
    "status": "How far the production has got.",
    # Fields from a film's nested arrays
    "genre_id": "The source's id of the genre.",
    "genre_name": "The genre in English. Several ids may share a name.",
    "actor_id": "The source's id of the person acting.",
    "actor_name": "The actor's name as credited. Namesakes share it.",
    "character": "The role played.",
    "crew_id": "The source's id of the crew member.",
    "crew_name": "The crew member's name as credited.",
    "director_name": "The director's name as credited. Namesakes share it.",
    "gender": "The person's gender as a label.",
    "job": "What the crew member did.",
    "company_id": "The source's id of the production company.",
    "company_name": "The production company's name. Namesakes share it.",
    "origin_country": "The code of the company's home country.",
    "country_iso": "The ISO 3166-1 code of a production country.",
    "country_name": "The name of a production country.",
    "language_iso": "The ISO 639-1 code of a spoken language.",
    "language_name": "The name of a spoken language.",
    # Periods and hot lists
    "decade": "The year of release, rounded down to ten.",
    "release_year": "The year of release.",
    "release_month": "The month of release, from 1 to 12.",
    "month_name_en": "The month of release in English.",
    "list_type": "The hot list that carried the film.",
    "snapshot_date": "The day that the hot list was read for.",
    "load_date": "The day of the monthly fetch.",
    # Aggregate metrics
    "total_movies": "The films in the group. In the marts, copies and repeated entries can add up.",
    "total_actors": "Acting credits, not distinct people.",
    "total_revenue": "The sum of the films' revenues.",
    "total_box_office": "The sum of the films' revenues.",
    "highly_rated_movies": "The films with a high rating from enough voters.",
    "popular_recent_movies": "The popular films among the recent releases.",
    "non_us_pt_movies": "The films whose original language is neither English nor Portuguese.",
    "top_genre": "The genre with the most distinct films.",
    "avg_budget": "The mean budget.",
    "avg_revenue": "The mean revenue.",
    "avg_profit": "The mean profit.",
    "avg_roi": "The mean of the films' returns, in which tiny budgets weigh heavily.",
    "avg_rating": "The mean of the films' ratings.",
    "avg_popularity": "The mean popularity.",
    "avg_runtime_minutes": "The mean length in minutes.",
}
