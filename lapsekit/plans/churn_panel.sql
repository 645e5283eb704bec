-- Every per-record churn feature of the account_txns view, one row per record.
-- Amount and plan gaps are filled per customer; customers order their records
-- by date ascending (NULL dates last), then row_id.  As-of date 2024-03-01.
WITH src AS (
    SELECT row_id, customer_id, date, issuing_date, churn, plan_type AS raw_plan,
           CASE WHEN isnan(transaction_amount) OR isinf(transaction_amount) THEN NULL
                ELSE transaction_amount END AS raw_amount
    FROM account_txns
),
plan_counts AS (
    SELECT customer_id, raw_plan, count(*) AS c
    FROM src WHERE raw_plan IS NOT NULL GROUP BY customer_id, raw_plan
),
modes AS (
    SELECT customer_id, raw_plan AS mode_plan
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, raw_plan) AS rk
          FROM plan_counts)
    WHERE rk = 1
),
plan_sets AS (
    SELECT customer_id, count(*) - 1 AS plan_switch_count FROM plan_counts GROUP BY customer_id
),
filled AS (
    SELECT s.*,
           coalesce(s.raw_amount, avg(s.raw_amount) OVER (PARTITION BY s.customer_id)) AS amt,
           coalesce(s.raw_plan, m.mode_plan) AS plan,
           coalesce(p.plan_switch_count, -1) AS plan_switch_count
    FROM src s LEFT JOIN modes m ON s.customer_id = m.customer_id
               LEFT JOIN plan_sets p ON s.customer_id = p.customer_id
),
ordered AS (
    SELECT *,
        row_number() OVER o AS seq,
        lag(amt) OVER o AS prev_transaction,
        lag(date) OVER o AS prev_date,
        lag(plan) OVER o AS prev_plan,
        avg(amt) OVER (o ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS transaction_amount_3m_avg,
        avg(amt) OVER (o ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS transaction_amount_6m_avg,
        sum(amt) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_transaction,
        min(date) OVER w AS first_transaction,
        max(date) OVER w AS last_transaction_date,
        count(amt) OVER w AS total_transactions,
        avg(amt) OVER w AS avg_transaction_amount,
        coalesce(stddev_samp(amt) OVER w, 0.0) AS std_transaction_amount,
        max(amt) OVER w AS max_transaction,
        min(amt) OVER w AS min_transaction,
        first_value(plan IGNORE NULLS) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first_plan,
        last_value(plan IGNORE NULLS) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_plan,
        avg(CASE WHEN plan = 'Premium' THEN 1.0 ELSE 0.0 END) OVER w AS premium_ratio,
        avg(CASE WHEN plan = 'Standard' THEN 1.0 ELSE 0.0 END) OVER w AS standard_ratio,
        avg(CASE WHEN plan = 'Basic' THEN 1.0 ELSE 0.0 END) OVER w AS basic_ratio
    FROM filled
    WINDOW o AS (PARTITION BY customer_id ORDER BY date ASC NULLS LAST, row_id),
           w AS (PARTITION BY customer_id)
),
derived AS (
    SELECT *,
        amt - prev_transaction AS transaction_trend,
        coalesce(datediff('day', prev_date, date), 0) / 30.0 AS inactive_months,
        datediff('day', last_transaction_date, DATE '2024-03-01') AS days_since_last_txn,
        datediff('day', issuing_date, date) AS customer_tenure_days,
        CASE WHEN prev_plan IS NOT DISTINCT FROM 'Premium' AND plan IS DISTINCT FROM 'Premium'
             THEN 1 ELSE 0 END AS is_downgraded,
        CASE WHEN plan IS NOT DISTINCT FROM 'Premium' AND prev_plan IS DISTINCT FROM 'Premium'
             THEN 1 ELSE 0 END AS is_upgraded,
        CAST(CASE WHEN cumulative_transaction > 0
                  THEN least(ceil(cumulative_transaction / 100.0) - 1, 32) END AS INTEGER) AS transaction_level
    FROM ordered
)
SELECT row_id, customer_id, date, issuing_date, churn,
       raw_amount, raw_plan,
       amt AS transaction_amount, plan AS plan_type, seq,
       prev_transaction, transaction_trend, inactive_months,
       first_transaction, last_transaction_date, days_since_last_txn, customer_tenure_days,
       total_transactions, avg_transaction_amount, std_transaction_amount,
       max_transaction, min_transaction, transaction_amount_3m_avg, transaction_amount_6m_avg,
       first_plan, last_plan, CAST(plan_switch_count AS INTEGER) AS plan_switch_count,
       premium_ratio, standard_ratio, basic_ratio, is_downgraded, is_upgraded,
       cumulative_transaction, transaction_level,
       days_since_last_txn / NULLIF(customer_tenure_days, 0) AS transaction_gap,
       std_transaction_amount / NULLIF(avg_transaction_amount, 0) AS spending_variability,
       customer_tenure_days * cumulative_transaction / NULLIF(plan_switch_count + 1, 0) AS loyalty_score,
       CASE WHEN inactive_months > 0.933333333333333 THEN 1 ELSE 0 END AS high_churn_risk,
       transaction_amount_3m_avg - transaction_amount_6m_avg AS transaction_trend_score
FROM derived
