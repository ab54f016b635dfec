SELECT stock_code, recent_sum,
       recent_sum * (0.3 + 1.2 * (CAST('0x' || left(md5('42:' || stock_code), 8) AS BIGINT) / 4294967296))
           AS current_balance,
       (SELECT anchor_date FROM anchor_date) AS observation_date
FROM recent_sales
