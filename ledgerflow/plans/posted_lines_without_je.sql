-- Live posted schedule lines whose journal entry is missing or deleted.
SELECT sxid, sxrevenueitemid, sxjeentryid, sxactualdate, sxtrxamount FROM schedule_lines
WHERE upper(rtrim(sxrowdeleted)) = 'N' AND sxactualdate IS NOT NULL
  AND (sxjeentryid IS NULL OR sxjeentryid NOT IN (
    SELECT sxjournalentryid FROM subledger_entries WHERE upper(rtrim(je_rowdeleted)) = 'N'))
