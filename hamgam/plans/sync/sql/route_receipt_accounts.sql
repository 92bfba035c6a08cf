-- uses: routed_receipts
SELECT idd, route_value, route, account_id FROM routed_receipts
