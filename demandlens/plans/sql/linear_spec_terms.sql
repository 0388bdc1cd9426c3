WITH t AS (
    SELECT *, (category = 'Intercept' OR variable = '(blank)') AS icpt,
           CASE WHEN regexp_full_match(variable, '[0-9]+') THEN TRY_CAST(variable AS INTEGER) END AS mon
    FROM model_terms
),
k AS (
    SELECT product, CASE WHEN icpt THEN 'intercept' WHEN mon BETWEEN 1 AND 12 THEN 'month' ELSE 'variable' END AS kind,
           variable, coef, scaling, lag, position
    FROM t
),
r AS (
    SELECT product, kind, CASE WHEN kind = 'intercept' THEN '(blank)' ELSE variable END AS variable, coef, scaling, lag,
           row_number() OVER (PARTITION BY product, kind, CASE WHEN kind = 'intercept' THEN '(blank)' ELSE variable END
                              ORDER BY CASE WHEN kind = 'intercept' THEN position ELSE -position END) AS rn
    FROM k
)
SELECT product, kind, variable, coef,
       CASE WHEN kind = 'variable' AND scaling <> 0 THEN scaling ELSE 1.0 END AS scale,
       CAST(CASE WHEN kind = 'variable' THEN lag ELSE 0 END AS INTEGER) AS lag
FROM r WHERE rn = 1
