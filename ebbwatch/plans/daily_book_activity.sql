-- The whole book's activity on each day of the training window.
SELECT
    report_date,
    report_date BETWEEN :predict_start AND :predict_end AS in_scoring,
    report_date >= :train_label_month AS in_label_month,
    count(DISTINCT master_account) AS accounts,
    count_if(is_login = 1) AS logins,
    sum(total_trading_amount) AS total_trading_amount
FROM account_daily
WHERE report_date BETWEEN :train_start AND :train_end
GROUP BY report_date
