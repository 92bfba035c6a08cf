-- uses: jalali_months
SELECT moment,
       printf('%02d_%02d_%04d %s', m, moment::DATE - first_day + 1, y, strftime(moment, '%H:%M')) AS stamp,
       printf('%04d/%02d', y, m) AS jalali_month
FROM (
    SELECT issue_date::TIMESTAMP AS moment FROM invoice_headers
    UNION SELECT issue_date FROM service_invoices
    UNION SELECT issue_date::DATE FROM service_invoices
    UNION SELECT receipt_date FROM receipts
)
ASOF JOIN jalali_months ON moment >= first_day::TIMESTAMP
