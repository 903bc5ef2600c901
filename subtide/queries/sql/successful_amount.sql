SELECT coalesce(sum(amount), 0)::DOUBLE AS successful_amount FROM exact_payments WHERE status = 'success'
