WITH loans AS (
    SELECT loan_id, customer_id, disbursement_date AS begins, maturity_date AS ends,
        try_cast(original_amount::VARCHAR AS DECIMAL(18, 2)) AS principal
    FROM fact_cartera_creditos
    QUALIFY row_id = max(row_id) OVER (PARTITION BY loan_id)
        AND customer_id IS NOT NULL AND maturity_date > disbursement_date
)
SELECT own.loan_id, own.customer_id, count(other.loan_id) AS overlapping_loans,
    coalesce(
        sum(least(own.ends, other.ends) - greatest(own.begins, other.begins)) FILTER (other.loan_id IS NOT NULL), 0
    )::BIGINT AS overlap_days,
    count(*) FILTER (other.begins <= own.begins) AS running_at_start,
    coalesce(sum(other.principal) FILTER (other.begins <= own.begins), 0)::DECIMAL(18, 2) AS principal_at_start
FROM loans own
LEFT JOIN loans other ON own.customer_id = other.customer_id AND own.loan_id <> other.loan_id
    AND other.begins < own.ends AND own.begins < other.ends
GROUP BY own.loan_id, own.customer_id
