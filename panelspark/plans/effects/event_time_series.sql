-- uses: group_time_effects
SELECT cohort, ano - cohort AS event_time, if(ano < cohort, 'pre', 'post') AS phase, att, ci_low, ci_high,
       (ci_low > 0 OR ci_high < 0)::INT AS excludes_zero
FROM group_time_effects
