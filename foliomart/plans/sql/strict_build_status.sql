-- The status of each model when failed tests block everything downstream.
WITH RECURSIVE skipped AS (
    SELECT model FROM model_parents edges
    WHERE parent IN (SELECT model FROM warehouse_full_build WHERE tests_failed > 0)
    UNION
    SELECT edges.model FROM model_parents edges JOIN skipped ON edges.parent = skipped.model
)
SELECT model, if(tests_failed > 0, 'failed', 'passed') AS status, row_count, tests_failed
FROM warehouse_full_build
ANTI JOIN skipped USING (model)
UNION ALL
SELECT model, 'skipped', NULL, NULL FROM skipped
