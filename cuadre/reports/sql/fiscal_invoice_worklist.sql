SELECT job AS route, order_name, count(*) AS document_count, min(issued_at) AS first_issued,
    coalesce(rejection, 'eligible') AS eligibility
FROM ${routed_documents}
GROUP BY ALL
