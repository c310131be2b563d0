-- What each of the eight credit rules returns when it is run alone.
SELECT 1 AS rule, order_name, outcome, invoice_id FROM ${credit_full_individual_payments}
UNION SELECT 2, order_name, outcome, invoice_id FROM ${credit_full_global_payments}
UNION SELECT 3, order_name, outcome, invoice_id FROM ${credit_full_individual_settlements}
UNION SELECT 4, order_name, outcome, invoice_id FROM ${credit_full_global_settlements}
UNION SELECT 5, order_name, outcome, invoice_id FROM ${credit_partial_individual_payments}
UNION SELECT 6, order_name, outcome, invoice_id FROM ${credit_partial_global_payments}
UNION SELECT 7, order_name, outcome, invoice_id FROM ${credit_partial_individual_settlements}
UNION SELECT 8, order_name, outcome, invoice_id FROM ${credit_partial_global_settlements}
