-- uses: linked_pairs
WITH RECURSIVE reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM linked_pairs
    UNION
    SELECT r.customer_id, l.neighbour FROM reachable r JOIN linked_pairs l ON l.customer_id = r.other
)
SELECT customer_id, min(other) AS ring_id, count(*) AS ring_size FROM reachable GROUP BY customer_id
