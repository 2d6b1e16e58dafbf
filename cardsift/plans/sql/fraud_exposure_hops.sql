-- uses: linked_pairs, newest_cases
WITH RECURSIVE reached(customer_id, hops, source_customer_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM newest_cases
    WHERE customer_id IN (SELECT customer_id FROM newest_transactions UNION SELECT customer_id FROM newest_cardholders)
    UNION ALL
    SELECT l.neighbour, min(r.hops) + 1, min(r.source_customer_id)
    FROM reached r JOIN linked_pairs l USING (customer_id)
    WHERE l.neighbour NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY l.neighbour
)
SELECT * FROM reached
