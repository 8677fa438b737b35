-- The ISO 3166-1 codes of each region.
WITH regions (region, codes) AS (
    VALUES ('Africa', 'AO BF BI BJ BW CD CF CG CI CM CV DJ DZ EG EH ER ET GA GH GM GN GQ GW IO KE KM LR LS LY MA '
                   || 'MG ML MR MU MW MZ NA NE NG RE RW SC SD SH SL SN SO SS ST SZ TD TF TG TN TZ UG YT ZA ZM ZW'),
           ('Asia', 'AE AF AM AZ BD BH BN BT CN CY GE HK ID IL IN IQ IR JO JP KG KH KP KR KW KZ LA LB LK MM MN '
                 || 'MO MV MY NP OM PH PK PS QA SA SG SY TH TJ TL TM TR TW UZ VN YE'),
           ('South America', 'AR BO BR BV CL CO EC FK GF GS GY PE PY SR UY VE')
),
members AS (
    SELECT id, coalesce(region, 'Elsewhere') AS region
    FROM (SELECT id, unnest(country_codes) AS country_iso FROM {{ all_films }})
    LEFT JOIN (SELECT region, unnest(string_split(codes, ' ')) AS country_iso FROM regions) USING (country_iso)
    UNION SELECT id, 'World' FROM raw_movies
),
years AS (
    SELECT region, year(release_date) AS release_year, count(*) AS total_movies,
           count(*) FILTER (original_language NOT IN ('en', 'pt')) AS other_language_movies
    FROM {{ all_films }} JOIN members USING (id)
    WHERE release_date IS NOT NULL
    GROUP BY ALL
)
SELECT years.*, coalesce(earlier.other_language_movies, 0) AS previous_movies,
       years.other_language_movies - previous_movies AS increase,
       increase / nullif(previous_movies, 0) AS growth_rate,
       years.other_language_movies / nullif(world.other_language_movies, 0) AS world_share
FROM years
LEFT JOIN years earlier ON earlier.region = years.region AND earlier.release_year = years.release_year - 1
JOIN years world ON world.region = 'World' AND world.release_year = years.release_year
