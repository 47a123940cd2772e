SELECT * EXCLUDE (li_code) FROM ${project_output}
