SELECT * EXCLUDE (counted) FROM {{ tested_build }}
