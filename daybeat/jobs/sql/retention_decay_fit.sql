WITH fits AS (
    SELECT source, count(*) AS points,
           covar_pop(ln(retention), ln("day")) / var_pop(ln("day")) AS slope,
           avg(ln(retention)) - slope * avg(ln("day")) AS intercept
    FROM {{retention_curve}}
    WHERE "day" >= 1 AND retention > 0
    GROUP BY source
    HAVING count(*) >= 2
)
SELECT source, points, intercept, slope, exp(intercept) * pow(30, slope) AS retention_d30,
       exp(intercept) * pow(90, slope) AS retention_d90
FROM fits
