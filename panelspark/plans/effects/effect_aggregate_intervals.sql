-- uses: weighted_cells, county_changes, effect_aggregates
WITH influences AS (
    SELECT cohort, ano, countyreal, (2 * arm - 1) * (change - avg(change) OVER peers) / count(*) OVER peers AS influence
    FROM county_changes
    WHERE own_cohort IN (0, cohort)
    WINDOW peers AS (PARTITION BY cohort, ano, arm)
),
errors AS (
    SELECT kind, at_value, sqrt(sum(influence ^ 2)) AS se
    FROM (
        SELECT kind, at_value, countyreal, sum(share * influence) AS influence
        FROM influences JOIN weighted_cells USING (cohort, ano)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT kind, at_value, att, se, att - 1.959964 * se AS ci_low, att + 1.959964 * se AS ci_high
FROM effect_aggregates JOIN errors USING (kind, at_value)
