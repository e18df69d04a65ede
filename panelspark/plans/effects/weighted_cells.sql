-- uses: group_time_effects
SELECT *, weight / sum(weight) OVER (PARTITION BY kind, at_value) AS share
FROM (
    SELECT *, unnest(['overall', 'cohort', 'calendar', 'event']) AS kind,
           unnest([0, cohort, ano, ano - cohort]) AS at_value
    FROM group_time_effects
    JOIN (
        SELECT cohort, count(*) AS weight
        FROM (SELECT max(first_treat) AS cohort FROM county_panel GROUP BY countyreal)
        GROUP BY cohort
    ) USING (cohort)
)
WHERE post = 1 OR kind = 'event'
