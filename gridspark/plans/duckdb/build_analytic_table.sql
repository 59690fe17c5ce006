SELECT * FROM analytic
