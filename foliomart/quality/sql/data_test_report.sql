-- All data tests with their failure counts.
SELECT model, 'not_null' AS test, column_name, failures FROM dq_not_null
UNION ALL SELECT model, 'unique', column_name, failures FROM dq_unique
UNION ALL SELECT model, 'accepted_values', column_name, failures FROM dq_accepted_values
UNION ALL SELECT model, 'relationships', column_name, failures FROM dq_relationships
