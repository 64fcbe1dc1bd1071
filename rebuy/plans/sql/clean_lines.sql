-- Valid lines at or below the revenue cap.
WITH {clean}
SELECT * FROM clean
