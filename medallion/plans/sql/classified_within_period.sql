-- Classification with copies ranked only inside one file period.
SELECT * EXCLUDE (early_reason, copy_rank, period_copy_rank),
       coalesce(early_reason, CASE WHEN period_copy_rank > 1 THEN 'duplicate' END) AS rejection_reason
FROM early_rejections
