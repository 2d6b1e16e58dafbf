-- uses: payments, enrolled_device_grace, home_night, first_time_merchant
SELECT
    transaction_id, p.customer_id, is_suspect_device, is_home_night, is_high_value, is_first_time_merchant,
    is_favored_mcc, is_suspect_device AND is_home_night AND is_high_value AND is_first_time_merchant AS is_takeover
FROM payments p
JOIN enrolled_device_grace USING (transaction_id)
JOIN home_night USING (transaction_id)
JOIN first_time_merchant USING (transaction_id)
