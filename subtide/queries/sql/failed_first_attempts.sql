SELECT * FROM unique_payments WHERE is_failed AND is_retry IS NOT TRUE
