WITH RECURSIVE links AS (
    SELECT a.ticket AS one, b.ticket AS other
    FROM tickets_noc a JOIN tickets_noc b USING (itsm_servicenow)
    WHERE itsm_servicenow != ''
    UNION
    SELECT a.ticket, b.ticket
    FROM tickets_noc a JOIN tickets_noc b USING (workorder_salesforce)
    WHERE workorder_salesforce != ''
),
reachable AS (
    SELECT ticket, ticket AS member FROM tickets_noc WHERE ticket IS NOT NULL
    UNION
    SELECT ticket, other FROM reachable JOIN links ON one = member WHERE other IS NOT NULL
)
SELECT ticket, min(member) AS incidente, count(*) AS n_tickets FROM reachable GROUP BY ticket
