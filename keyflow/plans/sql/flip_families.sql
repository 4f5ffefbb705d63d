-- uses: observed_candidates
-- Each key that is smaller than all its neighbours spreads its name over the larger keys that it can reach.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM observed_candidates
),
spread AS (
    SELECT here AS node, here AS name FROM links GROUP BY here HAVING here <= min(there)
    UNION
    SELECT there, name FROM spread JOIN links ON here = node WHERE name < there
)
SELECT node, min(name) AS family_id, count(*) OVER (PARTITION BY min(name)) AS family_size
FROM spread
GROUP BY node
