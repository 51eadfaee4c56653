SELECT assignee_id AS company_id,
       if(disambig_assignee_organization NOT IN (FROM missing_markers),
          disambig_assignee_organization, 'Unknown Company') AS name
FROM assignee_records
QUALIFY row_number() OVER (PARTITION BY assignee_id ORDER BY line_no) = 1
