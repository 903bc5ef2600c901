SELECT acquisition_channel, avg_ltv, subscribers
FROM gold_ltv_by_channel
QUALIFY row_number() OVER (ORDER BY avg_ltv DESC, acquisition_channel) = 1
