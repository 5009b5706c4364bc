SELECT origin_id AS line_id, exact_sig AS sig,
    CASE WHEN exact_sig <= 100 THEN 'Low' WHEN exact_sig <= 500 THEN 'Moderate' WHEN exact_sig > 500
        THEN 'High' END
        AS class_inclusive,
    sig_class AS class_exclusive,
    coalesce(exact_sig IN (100, 500), true) AS differs
FROM json_reports
WHERE origin = 'line'
