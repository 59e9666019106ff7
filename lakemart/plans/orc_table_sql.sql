-- Departments of region R07.
SELECT department_code, department_name, region_code, region_name FROM departments WHERE region_code = 'R07'
