WITH @rates@
SELECT currency FROM local_ccy
