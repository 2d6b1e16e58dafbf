-- uses: payments
WITH parts AS (
    SELECT transaction_id, TRY_CAST(string_split(ip_address, '.') AS BIGINT[]) AS octets
    FROM payments
    WHERE regexp_full_match(ip_address, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
), numbers AS (
    SELECT transaction_id, ((octets[1] * 256 + octets[2]) * 256 + octets[3]) * 256 + octets[4] AS ip_number
    FROM parts
    WHERE list_max(octets) <= 255
)
SELECT
    transaction_id, ip_number,
    bool_or(kind = 'TOR') IS TRUE AS is_tor,
    bool_or(kind = 'DATACENTER') IS TRUE AS is_datacenter,
    bool_or(kind = 'VPN') IS TRUE AS is_vpn,
    is_tor OR is_datacenter OR is_vpn AS is_proxy
FROM payments
LEFT JOIN numbers USING (transaction_id)
LEFT JOIN ip_ranges ON first_ip <= ip_number AND ip_number <= last_ip
GROUP BY transaction_id, ip_number
