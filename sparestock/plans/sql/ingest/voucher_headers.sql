-- Each voucher as it was first listed.
-- uses: voucher_listings
SELECT account, voucher_id, voucher_date, voucher_type, state, voucher_number, origin, kind,
    coalesce(voucher_date IN (run_date, run_date - 1), false) AS in_window, listings
FROM voucher_listings
WHERE nth = 1
