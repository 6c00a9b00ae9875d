-- Every conformed row with its first rejection reason, duplicates last.
SELECT * EXCLUDE (early_reason, copy_rank, period_copy_rank),
       coalesce(early_reason, CASE WHEN copy_rank > 1 THEN 'duplicate' END) AS rejection_reason
FROM early_rejections
