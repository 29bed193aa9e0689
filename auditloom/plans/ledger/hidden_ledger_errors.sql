-- uses: audit_trial_balance
SELECT reported.rule_id AS reported_rule, other.rule_id AS hidden_rule, count(*) AS row_count
FROM audit_trial_balance AS reported JOIN ledger_failures AS other USING (row_id)
WHERE reported.rule_id != other.rule_id
GROUP BY ALL
