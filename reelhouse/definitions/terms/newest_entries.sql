-- Each film's newest row over all hot lists.
SELECT * FROM {{ hot_entries }}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY snapshot_date DESC, loaded_at DESC, popularity DESC NULLS LAST,
             vote_count DESC NULLS LAST, vote_average DESC NULLS LAST
) = 1
