"""A small labelled table for the personal-data tagger: `{secret ...}` and `{phone ...}` mark what to find.

All keys and numbers are made up; none was ever valid.
"""

EXAMPLES = """
token = "{secret 9f2b7c41d0e85a63b7f19c2e4d8a06f5b3c7e912}" and then the build runs
the token = "{secret 03ad9e5f7b2c4861a0d3f5e7c9b1284d6f8a0c2e}" was left in the script
TOKEN = "{secret A81F0C3D5E7B9246A0C8E1F3D5B79204E6C8A1B3}" ERA LA CLAVE
api_key: {secret k7Gh2Lq9Zx4Vb8Nm1Tr6Wd3Yp5Cs0Jf} please rotate it
api key = {secret 5f4dcc3b5aa765d61d8327deb882cf99} for the test account
secret = '{secret Zk83hDq0PfL2mXw7RtB5vNc9JsGy4QaE}' in the settings file
password: {secret hT7kq93Lm2xP} for the shared mailbox
der token = "{secret e47a1c9b3d5f8206a4c8e0f2b6d79315c8a2e4f6}" steht in der datei
le token = "{secret 7b3e9d1f5a8c2046e7b9d3f1a5c80264e6b8d0f2}" est dans le fichier
export ACCESS_TOKEN={secret 4c9e2a7f1b8d3065e9a4c7f2b1d80536} before you start
bearer {secret eyJ0eXAiOiJKV1QiLCJhbGciOiJIUzI1NiJ9} was sent with the request
call {phone 555-0142-771} after lunch
phone {phone (555) 010-4477} or write
my phone is {phone 555-010-2299} and I am home at six
tel. {phone 030/5550-1234} ab neun uhr
telefon: {phone 0555-0101-88} bitte nach acht
the meeting is on 2024-05-17 at 10:30 in room 204
version 3.12.4 came out in 2023 and 2024
chapter 12 has 345 pages and 27 figures
order 4711 was sent on 12/05/2023
it costs 1,299.00 or 15% less in march
the commit is described in section 4.2.1 of the report
der preis ist 1.250,00 euro im jahr 2022
en 1998 il y avait 25000 habitants dans la ville
mp3 files and h264 video work on win32 and x86
the b2b market of 2020 grew by 3x
covid19 and g20 were in the news all week
a token of thanks for all the key people
the secret of a good soup is time and the key is salt
press the key and wait for the token to arrive
password rules are explained on the next page
the phone rang and nobody would call back
the quick brown fox jumps over the lazy dog
la casa de la playa es muy bonita en verano
der hund und die katze schlafen in der sonne
le chat dort sur la chaise dans la cuisine
THE WHOLE LINE IS IN CAPITALS AND SAYS NOTHING
words and*** more### words%%% with&&& marks$$$ here
first | second | third | fourth | fifth
isbn 978-3-16-148410-0 is printed on the back
"""
