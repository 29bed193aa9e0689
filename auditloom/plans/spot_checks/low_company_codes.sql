SELECT row_id, company_code, fiscal_period FROM trial_balance WHERE (company_code >= 1010) IS NOT TRUE
