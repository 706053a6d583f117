-- uses: fraud_detection_stream
SELECT * FROM fraud_detection_stream
