-- uses: newest_transactions, newest_cardholders
-- Every ordered pair of different customers who share a device, a phone or an email address.
WITH marks AS (
    SELECT customer_id, 'device' AS kind, device_id AS mark FROM newest_transactions WHERE device_id <> 'SYSTEM'
    UNION SELECT customer_id, 'phone', phone FROM newest_cardholders
    UNION SELECT customer_id, 'email', lower(email) FROM newest_cardholders
)
SELECT DISTINCT a.customer_id, b.customer_id AS neighbour
FROM marks a JOIN marks b USING (kind, mark)
WHERE mark <> '' AND a.customer_id <> b.customer_id
