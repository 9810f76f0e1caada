SELECT user_id, name || ' ' || surname AS nom_complet, email, spending.* EXCLUDE (user_id)
FROM ${silver_users_combined}
JOIN (
    SELECT
        user_id,
        count(transaction_id) AS num_compres,
        ${mean_in_cents(amount)} AS tiquet_mig,
        max(amount) AS max_compra,
        CAST(sum(amount) AS DECIMAL(20, 2)) AS total_gastat
    FROM ${silver_transactions_clean}
    GROUP BY user_id
) AS spending USING (user_id)
WHERE total_gastat > 500
ORDER BY total_gastat DESC
