{common/cleaned_receipts}
SELECT * FROM receipts
