-- Each timed history row once for each of its five windows.
SELECT *, 60 * (timestamp // 60 - unnest(range(5))) AS start FROM timed_edits
