-- after: customer_states
SELECT *, valid_to IS NULL AS is_current FROM states
