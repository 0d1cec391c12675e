-- The tokens are those of a run whose secret is 'example-secret'.
WITH tokenized AS (
    SELECT row_id, sha256(sha256('example-secret') || customer_id) AS customer_token, * EXCLUDE row_id
    FROM dim_clientes
), seen AS (
    SELECT 'auditor' AS role_name, * FROM tokenized
    UNION ALL BY NAME
    SELECT 'analista' AS role_name, row_id, customer_token, left(customer_name, 1) || '***' AS customer_name,
        segment, country_code, floor(credit_score / 50)::BIGINT * 50 AS credit_score, risk_profile
    FROM tokenized
), every_row AS (
    SELECT unnest((SELECT list(DISTINCT role_name) FROM permisos_acceso)) AS role_name, row_id FROM dim_clientes
)
SELECT * FROM every_row LEFT JOIN seen USING (role_name, row_id)
