-- The rows of the three hot lists.
SELECT 'trending' AS list_name, 'Trending' AS list_type, * FROM raw_trending
UNION ALL SELECT 'popular', 'Popular', * FROM raw_popular
UNION ALL SELECT 'now_playing', 'Now Playing', * FROM raw_now_playing
