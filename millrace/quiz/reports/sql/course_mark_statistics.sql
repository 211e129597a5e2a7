WITH centred AS (
    SELECT course, mark, study_hours, mark - avg(mark) OVER (PARTITION BY course) AS d
    FROM attempts WHERE course IS NOT NULL AND mark IS NOT NULL AND isfinite(study_hours)
), measured AS (
    SELECT course, count(*) AS n, avg(mark) AS mean_mark, var_samp(mark) AS var_mark,
           stddev_samp(mark) AS stddev_mark, covar_samp(mark, study_hours) AS covar,
           if(count(DISTINCT mark) > 1 AND count(DISTINCT study_hours) > 1,
              corr(mark, study_hours), NULL) AS correlation,
           if(count(DISTINCT mark) > 1, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skew,
           if(count(DISTINCT mark) > 1, avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS excess_kurtosis
    FROM centred GROUP BY course
)
SELECT course, n,
       if(abs(COLUMNS(* EXCLUDE (course, n))) <= 1e-9, 0, COLUMNS(* EXCLUDE (course, n)))
FROM measured
